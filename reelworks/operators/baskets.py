"""Exact item co-occurrence counts that scale to very large baskets.

Narrow baskets are exploded into pairs, at a bounded cost per row. Wide baskets are not expanded
unconditionally: they only contribute counts to candidate pairs that could qualify for the
result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from reelworks.operators.ranking import top_k
from reelworks.operators.sizing import materialise_for_size_stats
from reelworks.sources.scratch import materialise

NARROW_BASKET_ROWS = 64


class Baskets:
    """Rows grouped into item sets by ``basket_cols``.

    ``narrow`` has one sorted array of ``items`` for each basket of at most ``width`` rows. ``wide``
    has one row per ``basket`` and ``item`` for larger baskets, with the basket's ``size``, or is
    None if there are no larger baskets. ``width`` affects only performance.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_cols: Sequence[str],
        item_col: str,
        width: int = NARROW_BASKET_ROWS,
    ):
        members = rows.select(*basket_cols, col(item_col).alias("item"))
        basket_key = struct(*basket_cols)
        # Taking width + 1 rows detects a wide basket without collecting all of its items.
        classified = materialise(
            top_k(members, basket_cols, ["item"], width + 1)
            .groupBy(*basket_cols)
            .agg(
                sort_array(collect_set("item")).alias("items"),
                F.count("*").alias("rows"),
            )
            .select("items", when(col("rows") > width, basket_key).alias("basket"))
        )
        self._width = width
        self.narrow = classified.where("basket IS NULL").select("items")
        self.wide = None
        wide_keys = classified.where("basket IS NOT NULL").select("basket")
        if not wide_keys.isEmpty():
            wide = members.select(basket_key.alias("basket"), "item").distinct()
            wide = materialise(
                wide.join(materialise_for_size_stats(wide_keys), "basket", "semi")
            )
            sizes = materialise(wide.groupBy("basket").agg(F.count("*").alias("size")))
            self.wide = materialise(wide.join(sizes, "basket"))

    def count(self) -> int:
        return self.narrow.count() + (
            0 if self.wide is None else self.wide.select("basket").distinct().count()
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        items = self.narrow.select(explode("items").alias("item"))
        if self.wide is not None:
            items = items.unionByName(self.wide.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("baskets"))

    def narrow_pairs(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` with their co-occurrence count (``together``) in narrow baskets."""
        return count_pairs(self.narrow)

    def pairs(self, min_count: int) -> DataFrame:
        """Return all pairs ``a`` < ``b`` whose co-occurrence count (``together``) is at least ``min_count``."""
        pairs = self.narrow_pairs()
        if self.wide is not None:
            pairs = self._add_wide_counts(pairs, self._recurring_wide_pairs(min_count))
        return pairs.where(col("together") >= min_count)

    def neighbours(self, k: int) -> DataFrame:
        """Return the top ``k`` ``neighbour`` rows per ``item``, ranked by co-occurrence count (``weight``).

        Ties go to the lower id.
        """
        pairs = self.narrow_pairs()
        if self.wide is not None:
            # A pair that shares a single basket can only qualify on the tie-break, which favours the lowest ids.
            lowest_ids = top_k(self.wide, ["basket"], ["item"], k + 1).selectExpr(
                "basket", "item AS other"
            )
            tie_candidates = (
                self.wide.join(materialise(lowest_ids), "basket")
                .where("item != other")
                .selectExpr("least(item, other) AS a", "greatest(item, other) AS b")
            )
            pairs = self._add_wide_counts(
                pairs, tie_candidates.unionByName(self._recurring_wide_pairs(2))
            )
        edges = symmetrise_pairs(pairs).selectExpr(
            "a AS item", "b AS neighbour", "together AS weight"
        )
        return top_k(edges, ["item"], [desc("weight"), "neighbour"], k).drop("place")

    def _recurring_wide_pairs(self, min_count: int) -> DataFrame:
        """Return a superset of the pairs that share at least ``min_count`` wide baskets.

        Uses prefix filtering: a pair's smallest shared basket is enough to find it, so each item skips its
        ``min_count - 1`` largest. The remaining rows are self-joined in tiles to distribute the work.
        """
        members = self.wide
        if min_count > 1:
            largest = top_k(members, ["item"], [desc("size"), "basket"], min_count - 1)
            members = materialise(
                members.join(
                    largest.select("basket", "item"), ["basket", "item"], "anti"
                )
            )
        num_buckets = f"ceil(size / {self._width})"
        item_bucket = f"pmod(xxhash64(item), {num_buckets})"
        all_buckets = f"explode(sequence(0L, {num_buckets} - 1))"
        left = members.selectExpr(
            "basket",
            "item AS a",
            f"{item_bucket} AS tile_row",
            f"{all_buckets} AS tile_column",
        )
        right = members.selectExpr(
            "basket",
            "item AS b",
            f"{all_buckets} AS tile_row",
            f"{item_bucket} AS tile_column",
        )
        tiles = left.join(right.hint("merge"), ["basket", "tile_row", "tile_column"])
        return tiles.where("a < b").select("a", "b")

    def _add_wide_counts(
        self, narrow_pairs: DataFrame, wide_pairs: DataFrame
    ) -> DataFrame:
        """Compute exact counts for both sets of pairs, probing from the item with fewer wide baskets."""
        candidates = narrow_pairs.unionByName(wide_pairs.withColumn("together", lit(0)))
        candidates = materialise(
            candidates.groupBy("a", "b").agg(F.sum("together").alias("together"))
        )
        basket_counts = materialise(self.wide.groupBy("item").count())
        wide_matches = (
            candidates.join(basket_counts.toDF("a", "spread_a"), "a")
            .join(basket_counts.toDF("b", "spread_b"), "b")
            .selectExpr(
                "a",
                "b",
                "if(spread_a < spread_b, a, b) AS item",
                "if(spread_a < spread_b, b, a) AS other",
            )
            .join(self.wide, "item")
            .join(
                self.wide.selectExpr("basket", "item AS other"),
                ["basket", "other"],
                "semi",
            )
            .selectExpr("a", "b", "1L AS together")
        )
        return (
            candidates.unionByName(wide_matches)
            .groupBy("a", "b")
            .agg(F.sum("together").alias("together"))
        )


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Count co-occurrences (``together``) of ``a`` < ``b`` in sorted ``items`` arrays, whose length must be bounded."""
    return (
        baskets.selectExpr("items", "posexplode(items) AS (earlier, b)")
        .selectExpr("explode(slice(items, 1, earlier)) AS a", "b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("together"))
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair of ``a`` and ``b`` in both directions, in one pass over the input."""
    other_cols = [column for column in pairs.columns if column not in ("a", "b")]
    return pairs.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_cols
    )
