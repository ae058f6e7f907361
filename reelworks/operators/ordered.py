"""Skew-tolerant running aggregates and row numbers.

A window processes each group in a single task, which fails for an account that holds a third of all rows.
Only non-skewed groups therefore use a plain window. Skewed groups are range-partitioned into even slices.
Each slice is aggregated independently, then combined with an offset from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelworks.operators.joins import join_null_safe
from reelworks.operators.ranking import SortOrder
from reelworks.operators.skew import SkewedGroups
from reelworks.sources.scratch import materialise

_SLICE_COLUMN = "_slice"

# Maps each aggregate type to its aggregate function and a function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda a, b: coalesce(a + b, a, b)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}

AggregateSpec = tuple[str, Column | str]


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    *,
    before: bool = False,
    **aggs: AggregateSpec,
) -> DataFrame:
    """Add running aggregates per group, excluding the current row if ``before`` is set.

    Each keyword names an output column and gives its aggregate type (sum, min or max) and input, for example
    ``balance=("sum", "amount")``. ``order`` must be unique within a group. ``rows`` is scanned
    more than once, so it should be materialised or cheap to compute.
    """
    if not by:
        return with_running_aggregates(
            rows.withColumn("_all", lit(0)), ["_all"], order, before=before, **aggs
        ).drop("_all")
    window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if before else 0
    )
    agg_cols = {
        name: _AGGREGATE_FUNCTIONS[agg_type][0](value).over(window.partitionBy(*by))
        for name, (agg_type, value) in aggs.items()
    }
    return SkewedGroups(rows, by).split(
        rows,
        ordinary=lambda df: df.withColumns(agg_cols),
        hot=lambda df: _compute_running_by_slice(df, by, order, window, aggs),
    )


def _compute_running_by_slice(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    window: WindowSpec,
    aggs: Mapping[str, AggregateSpec],
) -> DataFrame:
    # Materialise to pin the range partition boundaries, which would otherwise change on recomputation.
    sliced_df = materialise(
        rows.repartitionByRange(*by, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    slice_keys = [_SLICE_COLUMN, *by]
    slice_window = window.partitionBy(*slice_keys)
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    partial_aggs = []
    offset_cols = []
    result_cols = []
    for name, (agg_type, value) in aggs.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[agg_type]
        partial_aggs.append(aggregate(value).alias(name))
        offset_cols.append(
            aggregate(name).over(preceding_window).alias(f"_carried_{name}")
        )
        result_cols.append(
            combine(aggregate(value).over(slice_window), col(f"_carried_{name}")).alias(
                name
            )
        )

    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*partial_aggs)
        .select(
            *slice_keys,
            *offset_cols,
            count("*").over(preceding_window).alias("_earlier_pieces"),
        )
        .where(col("_earlier_pieces") > 0)
    )
    # Safe to broadcast: only a slice's first group can start earlier, so there are fewer offsets than slices.
    return join_null_safe(sliced_df, broadcast(offsets_df), slice_keys, "left").select(
        *rows.columns, *result_cols
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_aggregates(rows, by, order, **{output_col: ("sum", lit(1))})


def with_sequential_ids(
    rows: DataFrame, order: SortOrder, output_col: str, last_id: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``last_id + 1``. ``order`` must be unique across rows."""
    # monotonically_increasing_id stores the row index in the lower 33 bits and the partition id above them.
    row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced_df = materialise(
        sorted_df.withColumns(
            {_SLICE_COLUMN: spark_partition_id(), "_index": row_index}
        )
    )
    slice_sizes = dict(sliced_df.groupBy(_SLICE_COLUMN).count().collect())
    start_ids = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=last_id + 1,
    )
    start_id = expr(f"array({', '.join(f'{value}L' for value in start_ids)})")[
        col(_SLICE_COLUMN)
    ]
    return sliced_df.withColumn(output_col, start_id + col("_index")).drop(
        _SLICE_COLUMN, "_index"
    )
