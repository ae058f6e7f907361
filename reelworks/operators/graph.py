"""Iterative graph algorithms, checkpointed to shared storage every few iterations to truncate lineage."""

from contextlib import closing
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelworks.operators.baskets import Baskets, symmetrise_pairs
from reelworks.operators.sizing import estimated_bytes
from reelworks.operators.skew import SkewedGroups
from reelworks.sources.scratch import IterationCheckpointer, materialise

_HOPS_PER_MERGE = 4
_STEPS_PER_CHECK = 6
_LEAST_LINK_BYTES_PER_TASK = 1 << 20
_MOST_LINK_BYTES_PER_TASK = 32 << 20


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its component's lowest node (``component``) and ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into a
    nearby one with a lower hash, and the hash is reseeded at each iteration. The graph shrinks by a
    constant factor on average, so even a long chain takes O(log n) iterations.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(pairs.select("a", "b"))
    mappings = []
    for iteration in count():
        mapping = materialise(_find_merge_targets(edges, iteration))
        mappings.append(mapping)
        edges = checkpointer.advance(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    # Compose the mappings in reverse, starting from the smallest, so that each is joined only once.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        composed = mapping.join(roots.toDF("into", "root"), "into", "left")
        roots = composed.select("node", coalesce("root", "into").alias("into"))
    roots = materialise(roots)
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return roots.join(materialise(components), "into").select(
        "node", "component", "size"
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target (``into``) by following the lowest neighbouring hash for a few hops."""

    def hash_node(node: Column) -> Column:
        return xxhash64(node, lit(seed))

    node = col("a")
    neighbour = min_by("b", hash_node(col("b")))
    min_hash_node = when(hash_node(node) <= hash_node(neighbour), node).otherwise(
        neighbour
    )
    hops = materialise(
        symmetrise_pairs(edges).groupBy("a").agg(min_hash_node).toDF("node", "into")
    )
    targets = hops
    for _ in range(_HOPS_PER_MERGE - 1):
        targets = (
            targets.toDF("node", "via")
            .join(hops.toDF("via", "into"), "via", "left")
            .select("node", "into")
        )
    return targets


def page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank with edges weighted by shared basket count, returning ``item``, ``strength`` and ``score``.

    Scores average 1. Iteration stops when no score changes by more than ``tolerance`` times the base
    score ``1 - damping``, which guarantees that every score is within ``tolerance`` of its true value.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie strictly between 0 and 1, and tolerance above 0"
        )
    with closing(Network(baskets)) as network:
        return _iterate_scores(network, damping, tolerance)


def _iterate_scores(network: "Network", damping: float, tolerance: float) -> DataFrame:
    base_score = 1 - damping

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            network.pass_on(scores)
            .groupBy("item")
            .agg((base_score + damping * F.sum("amount")).alias("score"))
        )

    scores, checkpointer = (
        network.strengths.select("item", lit(1.0).alias("score")),
        IterationCheckpointer(),
    )
    while True:
        for _ in range(_STEPS_PER_CHECK - 1):
            scores = update_scores(scores)
        previous = checkpointer.advance(scores)
        latest = checkpointer.advance(
            update_scores(previous).join(previous.toDF("item", "previous"), "item")
        )
        if latest.where(
            F.abs(col("score") - col("previous")) > tolerance * base_score
        ).isEmpty():
            return network.strengths.join(latest.drop("previous"), "item")
        # In chain or star graphs, scores oscillate and converge slowly. This weighted mean cancels the oscillation.
        scores = latest.select(
            "item",
            ((col("score") + damping * col("previous")) / (1 + damping)).alias("score"),
        )


class Network:
    """Item co-occurrence graph built from baskets. An item's ``strength`` is its weighted degree.

    Wide baskets are never expanded into edges. Each member contributes to a per-basket total,
    receives that total, and subtracts its own contribution through a self-loop of weight -1.

    Edges are partitioned by item once and cached until ``close``, so each iteration shuffles only scores.
    Lost cache partitions are recomputed from the materialised edges. Edges of hot items are not repartitioned.
    The cache uses a few large partitions, because each task pre-aggregates its contributions before the shuffle.
    """

    def __init__(self, baskets: Baskets):
        edges = materialise(
            symmetrise_pairs(baskets.narrow_pairs()).toDF("item", "receiver", "weight")
        )
        weights = edges.select("item", "weight")
        if baskets.wide is not None:
            members = baskets.wide.where("size > 1")
            weights = weights.unionByName(
                members.selectExpr("item", "size - 1 AS weight")
            )
            edges = edges.unionByName(
                members.selectExpr("item", "item AS receiver", "-1 AS weight")
            )
        self.strengths = materialise(
            weights.groupBy("item").agg(F.sum("weight").alias("strength"))
        )
        edges = self._with_share(edges)
        self._hot = SkewedGroups(edges, ["item"])
        self._hot_links, unskewed = edges.where(self._hot.contains_row), edges.where(
            ~self._hot.contains_row
        )
        size = estimated_bytes(edges)
        cores = edges.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            min(cores, size // _LEAST_LINK_BYTES_PER_TASK + 2),
            size // _MOST_LINK_BYTES_PER_TASK + 1,
        )
        self._links = (
            unskewed.repartition(self._tasks, "item")
            .sortWithinPartitions("item")
            .persist()
        )
        # The planner uses a cache's partitioning only once the cache is populated.
        self._links.count()
        self._members = (
            None
            if baskets.wide is None
            else self._with_share(members.withColumn("weight", lit(1)))
        )

    def close(self) -> None:
        self._links.unpersist()

    def _with_share(self, weighted: DataFrame) -> DataFrame:
        shares = weighted.join(self.strengths, "item").withColumn(
            "share", col("weight") / col("strength")
        )
        return materialise(shares.drop("weight", "strength"))

    def pass_on(self, scores: DataFrame) -> DataFrame:
        """Distribute each item's ``score`` over its edges, returning the destination ``item`` and ``amount``."""
        if self._hot or self._members is not None:
            scores = materialise(scores)
        # Match the edge partitioning. If the scores had more partitions, Spark would reshuffle the edges instead.
        joined = self._links.join(scores.repartition(self._tasks, "item"), "item")
        if self._hot:
            # Safe to broadcast: there are fewer hot items than shuffle partitions.
            joined = joined.unionByName(
                self._hot_links.join(
                    broadcast(scores.where(self._hot.contains_row)), "item"
                )
            )
        contributions = joined.selectExpr("receiver AS item", "score * share AS amount")
        if self._members is None:
            return contributions
        totals = (
            self._members.join(scores, "item")
            .groupBy("basket")
            .agg(expr("sum(score * share) AS amount"))
        )
        return contributions.unionByName(
            self._members.join(materialise(totals), "basket").select("item", "amount")
        )
