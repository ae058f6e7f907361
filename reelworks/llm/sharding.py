"""Deterministically shuffle rows into balanced shards using a Feistel permutation of the global row numbers."""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    raise_error,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelworks.operators.ordered import with_sequential_ids

_FEISTEL_ROUNDS = 8

# Up to 1,024 rows, fewer values than this are out of range. Above that, a step is out of range with probability <= 1/16.
_MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers from 0 to ``size`` - 1, computed independently for each value.

    The Feistel network permutes the smallest perfect-square domain that covers the range (Black and
    Rogaway, 2002). Out-of-range results are mapped back into the range by cycle walking.
    """

    size: int
    seed: int

    def forward(self, number: Column) -> Column:
        return self._walk(number, self._round, range(_FEISTEL_ROUNDS))

    def inverse(self, number: Column) -> Column:
        return self._walk(number, self._undo_round, range(_FEISTEL_ROUNDS)[::-1])

    @property
    def _side(self) -> Column:
        return lit(isqrt(max(self.size, 1) - 1) + 1).cast("long")

    def _halves(self, number: Column) -> tuple[Column, Column]:
        return call_function("div", number, self._side), number % self._side

    def _scramble(self, half: Column, key: Column) -> Column:
        return pmod(xxhash64(half, key, lit(self.seed).cast("long")), self._side)

    def _round(self, number: Column, key: Column) -> Column:
        left, right = self._halves(number)
        return right * self._side + pmod(left + self._scramble(right, key), self._side)

    def _undo_round(self, number: Column, key: Column) -> Column:
        left, right = self._halves(number)
        return pmod(right - self._scramble(left, key), self._side) * self._side + left

    def _walk(
        self,
        number: Column,
        round_fn: Callable[[Column, Column], Column],
        round_keys: range,
    ) -> Column:
        def apply_rounds(value: Column) -> Column:
            return aggregate(lit(list(round_keys)), value, round_fn)

        return aggregate(
            array_repeat(lit(0), _MAX_CYCLE_WALK_STEPS),
            apply_rounds(number.cast("long")),
            lambda value, _: when(value < self.size, value).otherwise(
                apply_rounds(value)
            ),
            lambda value: when(value < self.size, value).otherwise(
                raise_error("try another seed")
            ),
        )


def assign_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot`` within it. Shard row counts differ by at most one.

    Rows are numbered in ``key`` order without moving them to a single partition. The permuted row
    number p maps to shard p mod ``shards`` and slot p div ``shards``, so the result depends only
    on the rows and the seed. ``row_number_at`` computes the inverse mapping.

    Null keys sort first, and ties are broken by a hash of the row. Duplicate rows each get their own slot.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input returns
    an empty result.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    packed = df.drop("shard", "slot").select(
        struct("*").alias("row"), spark_partition_id().alias("origin")
    )
    # Identical rows are interchangeable, so ordering them by source partition reduces skew without changing the result.
    order = [col("row")[key], xxhash64(col("row").cast("string")), "origin"]
    numbered = with_sequential_ids(packed, order, "number", last_id=-1)
    permuted = numbered.select(
        "row",
        FeistelPermutation(numbered.count(), seed)
        .forward(col("number"))
        .alias("place"),
    )
    shard = col("place") % shards
    slot = call_function("div", col("place"), lit(shards))
    return permuted.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def row_number_at(
    shard: Column, slot: Column, row_count: int, shards: int = 16, seed: int = 0
) -> Column:
    """Return the zero-based row number, in key order, that ``assign_shards`` maps to the given shard and slot."""
    return FeistelPermutation(row_count, seed).inverse(slot * shards + shard)


def sort_by_shard_and_slot(sharded: DataFrame) -> DataFrame:
    """Range-partition and sort rows by shard and slot. A large shard can span multiple partitions."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write one ``shard=<n>`` Parquet partition per shard, with files in slot order. ``output_path`` must not exist."""
    sort_by_shard_and_slot(sharded).write.partitionBy("shard").parquet(output_path)
