"""Compare job output with reference SQL on the sample, edge-case and empty datasets."""

from contextlib import nullcontext

import pytest

from tests.support import (
    as_on_a_cluster,
    assert_matches_sql,
    assert_scalable,
    side_by_side,
)


class SqlComparison:
    """Base class for tests that compare jobs with reference SQL.

    Subclasses are parametrised by ``job``. ``statements`` maps each job to its SQL, and ``ordered``
    holds the jobs whose row order must also match.
    """

    statements: dict
    ordered: frozenset = frozenset()

    @pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
    @classmethod
    def outcomes(cls, request, spark):
        data_dir = request.getfixturevalue(request.param)

        def compare_with_sql(job) -> None:
            result = job(spark, data_dir)
            row_count = assert_matches_sql(
                result, cls.statements[job], data_dir, job in cls.ordered
            )
            assert row_count > 0 or request.param == "empty"
            assert_scalable(result)

        with as_on_a_cluster(spark) if request.param == "awkward" else nullcontext():
            with side_by_side(request, compare_with_sql) as futures:
                yield futures

    def test_matches_sql(self, outcomes, job):
        outcomes[job].result()
