import re

import pytest
from pyspark.sql import DataFrameWriter

from reelworks.llm import corpus
from tests.llm.support import make_documents_df
from tests.support import get_physical_plan, settings


def _forbid_plan_operators(monkeypatch, operator_pattern: str) -> None:
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not re.findall(operator_pattern, get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcasts to exercise the large-table code paths, and fail on Cartesian or nested loop joins."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    _forbid_plan_operators(monkeypatch, r"CartesianProduct|NestedLoopJoin")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def without_python(monkeypatch):
    """Fail any Parquet write whose physical plan contains a Python, pandas or Arrow operator."""
    _forbid_plan_operators(monkeypatch, r"Python|Pandas|Arrow")


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(
        spark, [], "doc_id long, text string, lang string, source string"
    )
