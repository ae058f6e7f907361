"""Jaccard similarity self-join that uses each owner's rarest items as blocking keys.

Candidates come from the prefix, length and position filters of Xiao, Wang, Lin and Yu (2008), which
avoid pairing owners on an item common to all sets. The bitmap filter of Sandes, Teodoro and Melo (2020)
then prunes nearly all false positives before the shuffle. No filter produces false negatives, and
sets are never collected, so they can be of any size.

When the number of owners grows but the number of items does not, even the rarest items form large buckets.
If the caller accepts some false negatives, these are split by MinHash bands, which get stricter as buckets grow.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    xxhash64,
)

from reelworks.operators.ordered import with_row_number
from reelworks.sources.scratch import materialise

# Number of 64-bit words in a set's bitmap. The filter works best for sets with fewer items than bits.
_BITMAP_WORDS = 4

# An item's bucket is large when the item appears in the prefixes of more than this many owners.
LARGE_BUCKET_THRESHOLD = 256


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    threshold: float,
    min_size: int = 1,
    miss_rate: float = 0.0,
) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` with Jaccard ``similarity`` >= ``threshold``, and their ``shared`` item count.

    Returned values are exact. ``miss_rate`` bounds each pair's false negative probability; by default none is missed.
    """
    if not 0 <= miss_rate < 1:
        raise ValueError(
            f"the chance to miss a pair must be at least 0 and below 1, not {miss_rate}"
        )
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    members_df = materialise(
        df.select(owner_col, item_col).toDF("owner", "item").distinct()
    )
    return (
        materialise(
            _find_candidate_pairs(
                generate_blocking_keys(members_df, threshold, min_size, miss_rate),
                threshold,
            )
        )
        .join(members_df.toDF("a", "item"), "a")
        .join(members_df.toDF("b", "item"), ["b", "item"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
        .where(col("similarity") >= threshold)
    )


def generate_blocking_keys(
    members_df: DataFrame, threshold: float, min_size: int, miss_rate: float
) -> DataFrame:
    """Return the blocking keys (``place``) for each ``owner``, with the columns the candidate filters need."""
    sets_df = members_df.groupBy("owner").agg(
        count("*").alias("size"), _parity_bitmap("item").alias("bitmap")
    )
    sets_df = materialise(sets_df.where(col("size") >= min_size))
    item_counts_df = materialise(
        members_df.groupBy("item").agg(count("*").alias("owners"))
    )
    ranked_df = with_row_number(
        materialise(members_df.join(item_counts_df, "item")),
        ["owner"],
        ["owners", "item"],
        "position",
    )

    # ``room`` is an upper bound on the overlap of two sets if this is their rarest shared item.
    prefixes_df = materialise(
        ranked_df.where("owners > 1")
        .join(sets_df, "owner")
        .selectExpr(
            "xxhash64(item) AS place",
            "owner",
            "size",
            "size - position + 1 AS room",
            "bitmap",
        )
        .where(col("room") >= _ceil_with_tolerance(threshold * col("size")))
    )
    if not miss_rate:
        return prefixes_df
    large_buckets_df = materialise(
        prefixes_df.groupBy("place")
        .count()
        .where(col("count") > LARGE_BUCKET_THRESHOLD)
    )
    if not (max_bucket_size := large_buckets_df.agg(F.max("count")).first()[0]):
        return prefixes_df
    skewed_df = materialise(prefixes_df.join(large_buckets_df, "place", "semi"))
    bands_df = _compute_lsh_bands(
        members_df.join(skewed_df, "owner", "semi"),
        ceil(log(max_bucket_size, 8)),
        threshold,
        miss_rate,
    )
    rebucketed_df = (
        skewed_df.join(bands_df, "owner")
        .withColumn("place", xxhash64("place", "band"))
        .drop("band")
    )
    return materialise(
        prefixes_df.join(large_buckets_df, "place", "anti").unionByName(rebucketed_df)
    )


def _compute_lsh_bands(
    members_df: DataFrame, hashes_per_band: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Compute enough MinHash bands per owner that sets at the threshold share none with probability <= ``miss_rate``."""
    num_bands = (
        1
        if threshold == 1
        else ceil(log(miss_rate) / log(1 - threshold**hashes_per_band))
    )
    min_hashes = (
        F.min(xxhash64("item", "number", lit(seed))) for seed in range(hashes_per_band)
    )
    exploded_df = members_df.withColumn(
        "number", explode(sequence(lit(1), lit(num_bands)))
    )
    return (
        exploded_df.groupBy("owner", "number")
        .agg(xxhash64(*min_hashes).alias("band"))
        .drop("number")
    )


def _find_candidate_pairs(prefixes_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a blocking key and pass the filters, with both sizes and the smaller set as ``a``."""
    # Two sets meet the threshold when their overlap is at least this fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = _ceil_with_tolerance(overlap_ratio * (col("size_a") + col("size_b")))
    short_prefixes_df = prefixes_df.where(
        col("room") >= _ceil_with_tolerance(2 * overlap_ratio * col("size"))
    )
    hamming_distance = sum(
        expr(f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])") for i in range(_BITMAP_WORDS)
    )
    return (
        short_prefixes_df.toDF("place", "a", "size_a", "room_a", "bitmap_a")
        .join(prefixes_df.toDF("place", "b", "size_b", "room_b", "bitmap_b"), "place")
        .where("size_a < size_b OR (size_a = size_b AND a < b)")
        .where(least("room_a", "room_b") >= min_overlap)
        .where(hamming_distance <= col("size_a") + col("size_b") - 2 * min_overlap)
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _parity_bitmap(item_col: str) -> Column:
    """Aggregate items into an XOR bitmap. Hamming distance is a lower bound on two sets' symmetric difference size."""
    bit = f"pmod(hash({item_col}), {64 * _BITMAP_WORDS})"
    words = (
        f"bit_xor(if({bit} div 64 = {i}, shiftleft(1L, {bit} % 64), 0L))"
        for i in range(_BITMAP_WORDS)
    )
    return array(*map(expr, words))


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, with a tolerance so that floating-point error does not push an integer to the next one."""
    return F.ceil(value - 1e-6)
