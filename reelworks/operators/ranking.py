"""Ranking operators that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from reelworks.operators.joins import join_null_safe
from reelworks.sources.scratch import materialise

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``rank_col``.

    Each partition is limited to ``k`` rows per group before the shuffle. Spark does this automatically
    for ``k`` up to ``windowGroupLimitThreshold``; above that, an explicit per-partition pass is added.
    """
    if k < 1:
        raise ValueError(f"a list length must be at least 1, not {k}")

    def limit_per_group(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).where(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", spark_partition_id()), [*by, "_task"]
        ).drop("_task")
    return limit_per_group(df, by)


def first_per_group(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_k(df, by, order, 1, "_place").drop("_place")


def top_k_frequent_ids(df: DataFrame, k: int) -> DataFrame:
    """Explode each sorted, non-empty ``ids`` array into its top ``k`` by frequency: ``place``, ``id``, ``appearances``.

    Ties are broken by ascending id, nulls last. Counts come from run lengths, so no grouping or shuffle is needed.
    """
    passthrough_cols = df.drop("ids").columns
    null_flag = 1 << 31
    run_ends = "filter(sequence(0, size(ids) - 1), i -> NOT ids[i] <=> get(ids, i + 1) OR i = size(ids) - 1)"
    # Pack each run's sort key into one bigint. From high to low bits: negated length, null flag, end index.
    sort_key = f"shiftleft(bigint(coalesce(get(ends, run - 1), -1) - i), 32) + if(ids[i] IS NULL, {null_flag}L, 0L) + i"
    top_runs = f"slice(sort_array(transform(ends, (i, run) -> {sort_key})), 1, {k})"
    return (
        df.selectExpr("*", f"{run_ends} AS ends")
        .selectExpr(
            *passthrough_cols, "ids", f"posexplode({top_runs}) AS (ahead, packed)"
        )
        .selectExpr(
            *passthrough_cols,
            "ahead + 1 AS place",
            f"ids[int(packed & {null_flag - 1})] AS id",
            "-shiftright(packed, 32) AS appearances",
        )
    )


def ranked_histogram(
    df: DataFrame, value_col: str, by: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct value, with its row count (``ties``), ``rank`` and ``pct_rank``.

    The window runs over distinct values instead of rows. It is intended for counts and monetary sums:
    the magnitudes of n distinct integers (rental counts or cents) sum to at least about n^2 / 4, so
    the histogram grows only with the square root of the data size. Nulls are not ranked.
    """
    window = Window.partitionBy(*by, isnull(value_col)).orderBy(
        desc(value_col) if descending else asc(value_col)
    )
    preceding_count = F.sum("ties").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("ties")
    group_size = F.sum("ties").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_value = isnotnull(value_col)
    return (
        df.groupBy(*by, value_col)
        .agg(count("*").alias("ties"))
        .withColumns(
            {
                "rank": when(has_value, preceding_count + 1),
                "pct_rank": when(
                    has_value, preceding_count / greatest(group_size - 1, lit(1))
                ),
            }
        )
    )


def with_ranks(
    df: DataFrame, value_col: str, by: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Add each row's exact ``rank`` and ``pct_rank`` within its group. ``df`` is scanned twice."""
    histogram_df = materialise(
        ranked_histogram(df, value_col, by, descending).drop("ties")
    )
    return join_null_safe(df, histogram_df, [*by, value_col])
