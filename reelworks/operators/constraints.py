"""Table-level primary key, unique and foreign key checks. Each returns the violations it finds."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, isnull

from reelworks.sources.scratch import materialise

_MAX_VIOLATION_EXAMPLES = 5


class ConstraintViolation(Exception):
    """Raised when a constraint rejects a write. ``violations`` has all offending rows and ``examples`` a sample."""

    def __init__(self, rule: str, violations: DataFrame, examples: list[Row]):
        super().__init__(
            f"{rule} is broken, for example by {[row.asDict() for row in examples]}"
        )
        self.rule = rule
        self.violations = violations
        self.examples = examples


def require_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise ``ConstraintViolation`` if there are violations. In a warehouse update, this prevents publishing."""
    if examples := violations.take(_MAX_VIOLATION_EXAMPLES):
        raise ConstraintViolation(rule, violations, examples)


def find_primary_key_violations(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return primary keys that are duplicated or contain a null, with their count (``rows``) and extra aggregates."""
    has_null = reduce(operator.or_, map(isnull, key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("rows"), *extra_aggs)
        .where((col("rows") > 1) | has_null)
    )


def find_unique_violations(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return all rows with duplicate values in ``columns``, with the group's count (``rows``) and extra aggregates.

    Rows with a null in any of the columns never count as duplicates.
    """
    non_null_df = df.dropna(subset=list(columns))
    return non_null_df.join(
        materialise(find_primary_key_violations(non_null_df, columns, *extra_aggs)),
        list(columns),
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key is not null and matches no parent."""
    return children.dropna(subset=list(on)).join(parents.select(*on), list(on), "anti")
