"""Detection and handling of skewed groups that are too large for a single task."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from reelworks.operators.sizing import fits_broadcast, fits_one_task, is_bucketed

# Up to this many rows, processing a group in one task is faster than redistributing it.
MIN_HOT_ROWS = 50_000

# One task can aggregate and sort this many narrow rows in about 200 MB of memory.
ROWS_PER_TASK = 800_000

_MIN_GROUPS_PER_TASK = 4
_SLOTS_PER_PARTITION = 64

Transform = Callable[[DataFrame], DataFrame]


def estimate_task_count(rows: DataFrame, fan_out: int = 1) -> int:
    """Estimate the tasks needed to aggregate or sort ``fan_out`` rows per input row. Small inputs skip the count."""
    return (
        1 if fits_one_task(rows) else math.ceil(rows.count() * fan_out / ROWS_PER_TASK)
    )


def fits_broadcast_row_limit(rows: DataFrame) -> bool:
    """Return whether size and row count allow a broadcast. Spark's byte limit admits millions of compressed rows."""
    return fits_broadcast(rows) and estimate_task_count(rows) <= 1


def repartition_if_large(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by key if the input is too large for one task. Use before aggregating all rows into lists."""
    num_tasks = estimate_task_count(rows)
    return (
        rows
        if num_tasks <= 1
        else rows.repartition(
            max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *by
        )
    )


class SkewedGroups:
    """Detect and handle skewed (hot) groups, each of which would fill more than one shuffle partition.

    There are fewer hot keys than partitions, so they fit in a filter. Detection costs one or two counts
    over the ``by`` columns. It affects only the execution strategy, never the result.

    Spark sizes tasks by compressed bytes, a poor predictor of memory use for narrow rows. If ``fan_out``,
    the number of rows produced per input row, is given, tasks are sized by row count instead.
    A group is then also hot if it would fill a large fraction of a task, which bounds the size of the others.
    Pass a known row ``count`` to save a scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        fan_out: int | None = None,
        count: int | None = None,
    ):
        self._by = list(by)
        self._hashes, self._tasks = [], None
        # Cast so that a join key hashes identically on both sides, even if one uses a narrower type.
        self._hash = xxhash64(
            *(col(field.name).cast(field.dataType) for field in rows.select(*by).schema)
        )
        if fits_one_task(rows):
            return
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if fan_out is not None:
            count = count or rows.count()
            required_tasks = math.ceil(count * fan_out / ROWS_PER_TASK)
            self._tasks = max(
                required_tasks,
                min(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
            )
            num_partitions = max(num_partitions, required_tasks * _MIN_GROUPS_PER_TASK)
        self._hashes = self._find(rows, num_partitions, count)

    def _find(
        self, rows: DataFrame, num_partitions: int, count: int | None
    ) -> list[int]:
        def find_hot_keys(candidates_df: DataFrame, key: Column) -> list[int]:
            counts_df = (
                candidates_df.groupBy(key).count().where(col("count") > MIN_HOT_ROWS)
            )
            top_counts = counts_df.orderBy(desc("count")).take(num_partitions)
            avg_partition_rows = (
                (count or rows.count()) / num_partitions if top_counts else 0
            )
            return [value for value, size in top_counts if size > avg_partition_rows]

        if count is None or count <= ROWS_PER_TASK:
            return find_hot_keys(rows, self._hash)
        # Cardinality may be too high to count per key. Count hash buckets first: a hot key makes its bucket hot.
        bucket = pmod(self._hash, lit(num_partitions * _SLOTS_PER_PARTITION))
        hot_buckets = find_hot_keys(rows, bucket)
        return (
            find_hot_keys(rows.where(bucket.isin(hot_buckets)), self._hash)
            if hot_buckets
            else []
        )

    def __bool__(self) -> bool:
        return bool(self._hashes)

    @property
    def contains_row(self) -> Column:
        """Predicate that is true for rows in a hot group."""
        return self._hash.isin(self._hashes)

    def split(self, rows: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``ordinary`` to non-skewed groups and ``hot`` to skewed groups, then union the results."""
        if not self:
            return ordinary(rows)
        return ordinary(rows.where(~self.contains_row)).unionByName(
            hot(rows.where(self.contains_row))
        )

    def gather(
        self, rows: DataFrame, by: Sequence[str] | None = None, min_tasks: int = 1
    ) -> DataFrame:
        """Repartition on the group key, or on ``by`` if given, using the estimated task count when available."""
        columns = by or self._by
        return (
            rows.repartition(max(self._tasks, min_tasks), *columns)
            if self._tasks
            else rows.repartition(*columns)
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to ``lookup_df``, which should have few rows per key, with tasks sized for the join output.

        ``how`` must be a join type that handles each left row independently: inner, left, semi or anti.
        """
        hot_lookup_df = broadcast(lookup_df.where(self.contains_row))
        return self.split(
            rows,
            lambda ordinary: self.gather(ordinary).join(
                self.gather(lookup_df), self._by, how
            ),
            lambda hot: self.gather(hot, hot.columns).join(
                hot_lookup_df, self._by, how
            ),
        )

    def per_group(self, rows: DataFrame, transform: Transform) -> DataFrame:
        """Apply a chain of aggregations and windows whose keys all include the ``by`` columns.

        Non-skewed groups are repartitioned first, so the whole chain reuses a single shuffle.
        Hot groups stay distributed, so each step pre-aggregates them and shuffles by its full key.
        """
        return self.split(
            rows, lambda ordinary: transform(self.gather(ordinary)), transform
        )


class SizedJoin:
    """A lookup join with few matches per key that scales task count, rather than task size, with its input.

    The constructor's inputs are only counted, so they should be materialised or cheap to compute. The DataFrames
    actually joined may be derived from them. Small joins, broadcasts and bucketed tables are left to Spark.
    """

    def __init__(self, rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._keys = rows.select(*on), lookup_df.select(*on)

    @cached_property
    def _groups(self) -> SkewedGroups | None:
        keys_df = self._keys[0].union(self._keys[1])
        if (
            fits_one_task(keys_df)
            or (count := keys_df.count()) <= ROWS_PER_TASK
            or all(map(is_bucketed, self._keys))
        ):
            return None
        return SkewedGroups(keys_df, self._on, fan_out=1, count=count)

    def per_key(self, rows: DataFrame, transform: Transform) -> DataFrame:
        """Aggregate one side by columns that include the join key, reusing the join's shuffle."""
        return (
            transform(rows)
            if self._groups is None
            else self._groups.per_group(rows, transform)
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the inputs, with the same result as a plain inner, left, semi or anti join."""
        can_broadcast = (
            fits_broadcast(lookup_df) and estimate_task_count(self._keys[1]) <= 1
        )
        if can_broadcast or self._groups is None:
            return rows.join(lookup_df, self._on, how)
        return self._groups.join(rows.hint("merge"), lookup_df, how)


def sized_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``SizedJoin``. Both inputs should be materialised or cheap to compute."""
    return SizedJoin(rows, lookup_df, on).join(rows, lookup_df, how)
