"""Join patterns that the DataFrame API has no shorthand for.

Adaptive query execution (AQE) splits a skewed join key across tasks, but only on a side whose rows
are joined independently: either side of an inner join, and the left side of a left, semi or anti join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from reelworks.operators.sizing import (
    get_broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
)
from reelworks.operators.skew import fits_broadcast_row_limit
from reelworks.sources.scratch import materialise

# Maximum number of 64-bit words in a Bloom filter. Each word is one row to broadcast.
MAX_FILTER_WORDS = 1 << 21

# Target and maximum keys per word, giving false positive rates of about 1% and 50% respectively.
_FEW_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32

# Limit the on-disk bytes sorted per task, since rows take several times their file size in memory.
STORED_BYTES_PER_TASK = 16 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {column: f"_right_{column}" for column in on}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def estimate_sort_tasks(*tables: DataFrame) -> int:
    """Estimate the tasks needed to sort stored tables from file sizes, which also reflect row width. Runs no Spark job."""
    return math.ceil(sum(map(estimated_bytes, tables)) / STORED_BYTES_PER_TASK)


def join_stored_tables(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, min_tasks: int = 1
) -> DataFrame:
    """Join stored tables on ``key``, scaling the partition count with file size to keep task size bounded."""
    num_tasks = max(estimate_sort_tasks(left, right), min_tasks)
    if num_tasks > 1:
        # Spark repartitions the left side to match. Doing so explicitly would shuffle it twice in a semi or anti join.
        right = right.repartition(
            max(num_tasks, right.sparkSession.sparkContext.defaultParallelism), *key
        )
    return left.join(right, list(key), how)


def with_placeholder_children(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return ``children`` plus a null-filled placeholder row for each childless parent. ``key`` identifies a parent.

    An inner join to the result is equivalent to a left join to ``children``. Unlike the left join,
    it can be split by AQE when the children are skewed towards one parent.
    """
    childless_keys = parents.select(key).join(
        children.select(key).distinct(), key, "anti"
    )
    return children.unionByName(childless_keys, allowMissingColumns=True)


def filter_to_load_range(table: DataFrame, load: DataFrame, column: str) -> DataFrame:
    """Prefilter ``table`` to the min/max range of ``column`` in ``load``.

    IDs and dates increase over time, so this lets the scan skip old files. A broadcastable table is returned unfiltered.
    """
    if fits_broadcast(table):
        return table
    # Collect the bounds as strings to avoid time zone conversion on the round trip through Python.
    bounds = load.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower_bound, upper_bound = (
        lit(bound).cast(table.schema[column].dataType) for bound in bounds
    )
    return table.where(col(column).between(lower_bound, upper_bound))


def prefilter_by_keys(
    table: DataFrame, load: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` by the join keys in ``load`` to reduce a later join's shuffle. Unmatched rows may remain.

    A large table is filtered to the range of the first key column. It is then semi-joined to the keys
    if they can be broadcast, or passed through a Bloom filter of them otherwise.
    """
    keys = load.select(*on)
    in_range = filter_to_load_range(table, keys, on[0])
    if fits_broadcast(table) or get_broadcast_threshold(table.sparkSession) < 0:
        return in_range
    if fits_broadcast_row_limit(keys):
        return in_range.join(keys, list(on), "semi").select(table.columns)
    return apply_bloom_filter(in_range, keys)


def apply_bloom_filter(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` with a Bloom filter built from ``keys``, without shuffling the table. False positives may remain.

    Each key sets three bits of one word. If the keys would saturate the largest filter, the table is returned unfiltered.
    """
    key_count = keys.count()
    if key_count > _MOST_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return table
    typed_keys = [
        col(column).cast(table.schema[column].dataType) for column in keys.columns
    ]
    word_index = pmod(
        xxhash64(*typed_keys),
        lit(min(key_count // _FEW_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)),
    )
    bit_a, bit_b, bit_c = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(*typed_keys, lit(seed)))
        for seed in range(3)
    )
    mask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
    bloom_filter = materialise(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return table.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )
