"""Approximate nearest neighbours by greedy beam search over a neighbour graph, with recall measured on a sample."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    size,
)

from reelworks.llm.batches import to_matrix
from reelworks.llm.corpus import (
    bounded_sample,
    broadcast_if_small,
    can_broadcast_id_pairs,
    stored,
)
from reelworks.llm.neighbour_graph import NeighbourGraph, select_valid_vectors
from reelworks.operators.ranking import top_k
from reelworks.sources.scratch import IterationCheckpointer

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    min_recall: float = 0.95,
    recall_sample: int = 100,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    ``queries`` has ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id``,
    ``distance`` and ``sample_recall``, and excludes the row with the query's own id.
    Distances are Euclidean, in double precision, and ties are broken by the smaller id.

    All queries are searched together. Each starts at random nodes, and at its own vector if that is indexed.
    It keeps its ``beam`` nearest nodes and expands them until no link leads closer. The results for
    ``recall_sample`` queries are then compared with a brute-force scan, and the beam grows by 50%
    until recall reaches ``min_recall``. The scan is used only for evaluation and adds nothing to the result.

    Queries rejected by ``select_valid_vectors`` or not matching the graph's dimensions return no rows. Others
    return fewer than ``k`` only if there are fewer candidates. Duplicate rows count once, and other columns are ignored.
    """
    query_vectors = stored(
        select_valid_vectors(queries)
        .where(size("vector") == graph.dimensions)
        .toDF("query_id", "query")
    )
    # Duplicate vectors tie on distance, so a query needs at most the k + 1 smallest ids per node.
    members = stored(top_k(graph.members, ["node"], ["vec_id"], k + 1).drop("place"))
    ground_truth = stored(
        _rank_neighbours(
            _scan(
                graph, bounded_sample(query_vectors, "query_id", recall_sample), k + 1
            ),
            members,
            k,
        )
    )

    query_vectors = broadcast_if_small(query_vectors)
    checkpointer = IterationCheckpointer(stored)
    exact_matches = query_vectors.join(graph.nodes, col("query") == col("vector"))
    candidates = exact_matches.limit(0).selectExpr(
        "query_id", "node", "0D AS distance", "false AS followed"
    )
    beam_width = max(beam, k + 1)
    while True:
        same_bucket = graph.random_group(
            "query_id", lit(beam_width)
        ) == graph.random_group("node")
        candidates = _walk(
            graph,
            query_vectors,
            exact_matches.union(query_vectors.join(graph.nodes, same_bucket)),
            candidates,
            beam_width,
            checkpointer,
        )
        results = stored(_rank_neighbours(candidates, members, k))
        if (
            measured_recall := recall(results, ground_truth)
        ) >= min_recall or beam_width >= graph.size:
            level = logging.INFO if measured_recall >= min_recall else logging.WARNING
            _log.log(
                level, "recall %.3f with a beam of %d", measured_recall, beam_width
            )
            return results.withColumn("sample_recall", lit(measured_recall))
        beam_width += beam_width // 2


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (``query_id``, ``vec_id``) pairs found, or 1 if the ground truth is empty."""
    num_expected = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "semi").count()
        / num_expected
        if num_expected
        else 1.0
    )


def _walk(
    graph: NeighbourGraph,
    query_vectors: DataFrame,
    entry_points: DataFrame,
    candidates: DataFrame,
    beam_width: int,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Extend ``candidates`` by beam search until each query's ``beam_width`` nearest are expanded (``followed``).

    Twice that many candidates are retained so that a wider search can resume from this one. Most iterations involve
    only the last few active queries. Their ids are counted and broadcast, so the graph is scanned but not shuffled.
    """
    next_neighbours = entry_points.select("query_id", array("node").alias("neighbours"))
    broadcast_visits = False
    new_nodes = array_except(
        flatten(collect_list("neighbours")), collect_list("node")
    ).alias("nodes")
    distance = arrow_udf(_euclidean_distances, "double")("query", "vector").alias(
        "distance"
    )
    in_beam = col("place") <= beam_width
    while True:
        nodes_by_query = (
            next_neighbours.unionByName(candidates, allowMissingColumns=True)
            .groupBy("query_id")
            .agg(new_nodes)
        )
        visits = nodes_by_query.select("query_id", explode("nodes").alias("node"))
        if broadcast_visits:
            pairs = graph.nodes.join(broadcast(visits), "node").join(
                query_vectors, "query_id"
            )
        else:
            pairs = visits.join(query_vectors, "query_id").join(graph.nodes, "node")
        scored = pairs.select(
            "query_id", "node", distance, lit(False).alias("followed")
        )
        ranked = checkpointer.advance(
            top_k(
                scored.unionByName(candidates),
                ["query_id"],
                ["distance", "node"],
                2 * beam_width,
            )
        )
        frontier = ranked.where(in_beam & ~col("followed")).select("query_id", "node")
        candidates = ranked.withColumn("followed", in_beam | col("followed")).drop(
            "place"
        )
        if not (frontier_size := frontier.count()):
            return candidates
        next_neighbours = graph.links.join(
            broadcast(frontier) if can_broadcast_id_pairs(frontier_size) else frontier,
            "node",
        ).drop("node")
        broadcast_visits = can_broadcast_id_pairs(frontier_size * 2 * graph.degree)


def _l2_norms(differences: np.ndarray) -> np.ndarray:
    # Use cumsum so that the squares are always added left to right, regardless of batch shape.
    return np.sqrt(np.cumsum(differences**2, axis=1)[:, -1])


def _euclidean_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(_l2_norms(to_matrix(left) - to_matrix(right)))


def _scan(graph: NeighbourGraph, sample: DataFrame, k: int) -> DataFrame:
    """Find each batch's ``k`` nearest nodes and their ``distance`` by brute force, for a bounded sample of queries."""
    queries = [(row.query_id, np.array(row.query)) for row in sample.collect()]

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            vectors = to_matrix(batch["vector"])
            for query_id, query in queries:
                distances = _l2_norms(query - vectors)
                nearest = np.lexsort((nodes, distances))[:k]
                query_ids = np.full(len(nearest), query_id)
                yield pa.record_batch(
                    {
                        "query_id": query_ids,
                        "node": nodes[nearest],
                        "distance": distances[nearest],
                    }
                )

    return graph.nodes.mapInArrow(
        find_nearest, "query_id long, node long, distance double"
    )


def _rank_neighbours(candidates: DataFrame, members: DataFrame, k: int) -> DataFrame:
    nearest = top_k(candidates, ["query_id"], ["distance", "node"], k + 1).join(
        members, "node"
    )
    ranked = top_k(
        nearest.where("vec_id != query_id"),
        ["query_id"],
        ["distance", "vec_id"],
        k,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "distance")
