"""Broadcast and partitioning decisions based on the optimiser's size estimates."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.sources.scratch import materialise

# Adaptive query execution coalesces this much data into one task anyway, so splitting it has no benefit.
ONE_TASK_BYTES = 1 << 20

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the plan's size estimate: the file size for stored data, usually too high for joins and aggregates."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is too small to justify a job to repartition it."""
    return estimated_bytes(rows) <= ONE_TASK_BYTES


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether equal rows are already co-located, so grouping or joining on all columns needs no shuffle."""
    return (
        "Exchange"
        not in rows.distinct()._jdf.queryExecution().executedPlan().toString()
    )


def materialise_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialise the input to get accurate size statistics, unless it is already broadcastable.

    Use for likely overestimates, such as a selective filter on a large table, so that a join can
    broadcast the result before shuffling its other side.
    """
    return rows if fits_broadcast(rows) else materialise(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if estimated_bytes(rows) < num_cores * _MIN_SPLIT_BYTES
        else rows
    )
