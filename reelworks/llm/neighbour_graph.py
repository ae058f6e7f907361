"""A nearest-neighbour graph built by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass joins the vectors to every node's forward
and reverse links, compares the nodes within each neighbourhood (the local join), and keeps every node's nearest.
The graph is initialised from the leaves of random projection trees, which takes fewer passes than random initialisation.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from reelworks.llm.batches import flatten_lists, to_matrix, build_list_array
from reelworks.llm.corpus import stored
from reelworks.llm.projections import compute_projection_orders
from reelworks.operators.ranking import first_per_group, top_k
from reelworks.sources.scratch import IterationCheckpointer

_log = logging.getLogger(__name__)

_NUM_TREES = 8
_LEAF_NODES_PER_LINK = 64

# Approximate limit on the vector components in the block of neighbourhoods that one task processes.
_COMPONENTS_PER_BLOCK = 1 << 24
_MAX_CELLS_PER_BATCH = 1 << 20
_LINKS_SCHEMA = (
    "node long, neighbours array<long>, distances array<double>, fresh array<boolean>"
)


class NeighbourGraph(NamedTuple):
    """A nearest-neighbour graph over deduplicated vectors.

    Identical vectors share one ``node``, keyed by their smallest id, so duplicates cannot fill each other's
    neighbour lists.
    """

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    degree: int

    def random_group(self, *keys: Column | str) -> Column:
        """Hash rows into buckets sized to hold about three times ``degree`` nodes each."""
        return pmod(xxhash64(*keys), lit(max(self.size // (3 * self.degree), 1)))


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``vec_id``, from rows with a non-null id and a finite, non-zero ``embedding``."""
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return first_per_group(valid_vectors, ["vec_id"], ["vector"])


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    tolerance: float = 0.05,
    max_passes: int = 12,
) -> NeighbourGraph:
    """Index the vectors from ``select_valid_vectors`` that have the most common length (the shorter on a tie).

    ``nodes`` has ``node`` and ``vector``, ``members`` maps each ``vec_id`` to its ``node``, and ``links`` has the
    ``neighbours`` of each ``node``: its ``degree`` nearest, plus its ``degree`` nearest reverse neighbours.
    Iteration stops when the fraction of links changed by a pass is at most ``tolerance``. Each pass's
    checkpoint replaces the previous one, so losing an executor costs at most one pass.
    """
    vectors = stored(select_valid_vectors(embeddings))
    most_common = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions = most_common.length if most_common else 0
    nodes = stored(
        vectors.where(F.size("vector") == dimensions)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"))
    )
    members = stored(vectors.join(nodes, "vector").select("node", "vec_id"))
    num_nodes = nodes.count()

    num_leaves = num_nodes // (_LEAF_NODES_PER_LINK * degree) + 1
    projection_orders = stored(
        compute_projection_orders(nodes, num_nodes, min(_NUM_TREES, num_leaves))
    )
    num_components = num_nodes * 2 * degree * max(dimensions, 2 * degree)
    num_blocks = max(
        num_components // _COMPONENTS_PER_BLOCK + 1,
        2 * nodes.sparkSession.sparkContext.defaultParallelism,
    )
    node_blocks = projection_orders.where("tree = 0").select(
        "node", _position_bucket(num_nodes, num_blocks).alias("block")
    )

    link_checkpointer = IterationCheckpointer(stored)
    neighbourhood_checkpointer = IterationCheckpointer(stored)
    leaf_members = projection_orders.join(nodes, "node").withColumn(
        "leaf", _position_bucket(num_nodes, num_leaves)
    )
    initial_candidates = leaf_members.groupBy("tree", "leaf").applyInArrow(
        lambda leaf: _find_leaf_candidates(leaf, degree), _LINKS_SCHEMA
    )
    links = link_checkpointer.advance(
        _select_nearest_links(
            initial_candidates.withColumn("offered", lit(True)), degree, num_blocks
        )
    )
    for _ in range(max_passes):
        neighbourhoods = _build_neighbourhoods(
            links, degree, [desc("fresh"), xxhash64("node", "chooser")]
        )
        active = neighbourhood_checkpointer.advance(
            neighbourhoods.where(array_contains("fresh", True)).join(
                node_blocks, "node"
            )
        )
        candidates = _generate_candidate_links(nodes, links, active, degree).withColumn(
            "offered", lit(True)
        )
        combined_links = links.withColumn("offered", lit(False)).unionByName(candidates)
        links = link_checkpointer.advance(
            _select_nearest_links(combined_links, degree, num_blocks)
        )
        num_changed = (
            links.agg(F.sum(F.size(array_remove("fresh", False)))).first()[0] or 0
        )
        _log.info("a pass changed %d of %d links", num_changed, num_nodes * degree)
        if num_changed <= tolerance * num_nodes * degree:
            break
    bidirectional = _build_neighbourhoods(links, degree, ["distance", "chooser"])
    links = link_checkpointer.advance(
        bidirectional.select("node", array_distinct("neighbours").alias("neighbours"))
    )
    return NeighbourGraph(nodes, members, links, num_nodes, dimensions, degree)


def _position_bucket(num_nodes: int, num_buckets: int) -> Column:
    """Map a sort position (``place``) to one of ``num_buckets`` contiguous ranges of roughly equal size."""
    return call_function("div", col("place"), lit(num_nodes // num_buckets + 1))


def _build_neighbourhoods(links: DataFrame, degree: int, order_by: list) -> DataFrame:
    """Combine each node's forward and reverse ``neighbours``, capping the reverse ones at ``degree`` to bound hubs."""
    edges = links.select("node", inline(arrays_zip("neighbours", "distances", "fresh")))
    reverse_edges = top_k(
        edges.toDF("chooser", "node", "distance", "fresh"), ["node"], order_by, degree
    )
    reverse_lists = reverse_edges.groupBy("node").agg(
        collect_list("chooser"), collect_list("fresh")
    )
    return links.join(
        reverse_lists.toDF("node", "choosers", "fresh_choices"), "node", "left"
    ).select(
        "node",
        concat("neighbours", coalesce("choosers", array())).alias("neighbours"),
        concat("fresh", coalesce("fresh_choices", array())).alias("fresh"),
    )


def _generate_candidate_links(
    nodes: DataFrame, links: DataFrame, neighbourhoods: DataFrame, degree: int
) -> DataFrame:
    """Join the vectors to the neighbourhoods and compare their members pairwise to generate candidate links.

    A vector is shuffled once per ``block`` that needs it rather than once per link. The neighbourhoods
    in a block are close together, so they share many of their vectors.
    """
    routes = neighbourhoods.select(
        col("block").alias("to"), explode("neighbours").alias("node")
    ).distinct()
    radii = links.select(
        "node",
        coalesce(get("distances", degree - 1), lit(float("inf"))).alias("radius"),
    )
    block_vectors = routes.join(nodes, "node").join(radii, "node")
    cogrouped = neighbourhoods.groupBy("block").cogroup(block_vectors.groupBy("to"))
    return cogrouped.applyInArrow(
        lambda block, vectors: _find_neighbourhood_candidates(block, vectors, degree),
        _LINKS_SCHEMA,
    )


def _select_nearest_links(links: DataFrame, degree: int, num_blocks: int) -> DataFrame:
    bucketed = links.drop("fresh").withColumn(
        "block", pmod(xxhash64("node"), lit(num_blocks))
    )
    return bucketed.groupBy("block").applyInArrow(
        lambda block: _merge_candidate_links(block, degree), _LINKS_SCHEMA
    )


def _find_leaf_candidates(leaf: pa.Table, degree: int) -> pa.Table:
    """Find candidates for half of each node's links within one leaf. Other leaves and NN-descent supply the rest."""
    leaf = leaf.sort_by("node")
    ids = leaf["node"].to_numpy()
    vectors = to_matrix(leaf["vector"])
    points = vectors - vectors[0]
    k = min((degree + 1) // 2, len(ids) - 1)
    sq_norms = np.einsum("ij,ij->i", points, points)
    neighbours, distances = [], []
    for chunk in np.array_split(
        np.arange(len(ids)), len(ids) ** 2 // _MAX_CELLS_PER_BATCH + 1
    ):
        # A node's own squared norm is constant across its row, so add it only to the selected entries.
        partial_distances = -2 * points[chunk] @ points.T
        partial_distances += sq_norms
        partial_distances[np.arange(len(chunk)), chunk] = np.inf
        nearest = np.argpartition(partial_distances, k, axis=1)[:, :k]
        neighbours.append(ids[nearest].ravel())
        distances.append(
            (
                np.take_along_axis(partial_distances, nearest, 1)
                + sq_norms[chunk, None]
            ).ravel()
        )
    src = np.arange(len(ids)).repeat(k)
    return _build_adjacency_lists(
        ids,
        src,
        np.concatenate(neighbours),
        np.concatenate(distances),
        np.ones(len(src), bool),
    )


def _find_neighbourhood_candidates(
    neighbourhoods: pa.Table, nodes: pa.Table, degree: int
) -> pa.Table:
    """For each node, find members of its neighbourhoods that are closer than its farthest current neighbour.

    Pairs where neither link is ``fresh`` are skipped because they have already been compared.
    """
    nodes = nodes.sort_by("node")
    ids = nodes["node"].to_numpy()
    vectors = to_matrix(nodes["vector"])
    radii = nodes["radius"].to_numpy()
    groups, neighbours = flatten_lists(neighbourhoods["neighbours"])
    members = np.searchsorted(ids, neighbours)
    positions = np.arange(len(groups)) - np.searchsorted(groups, groups)
    member_matrix = np.full((len(neighbourhoods), positions.max() + 1), -1)
    is_new = np.zeros(member_matrix.shape, bool)
    member_matrix[groups, positions], is_new[groups, positions] = (
        members,
        flatten_lists(neighbourhoods["fresh"])[1],
    )

    candidates = [(members[:0], members[:0], radii[:0])]
    num_buffered = 0
    num_cells = member_matrix.size * max(member_matrix.shape[1], vectors.shape[1])
    for chunk in np.array_split(
        np.arange(len(member_matrix)), num_cells // _MAX_CELLS_PER_BATCH + 1
    ):
        chunk_members = member_matrix[chunk]
        chunk_is_new = is_new[chunk]
        # Centre on one member to keep the dot products accurate in a tight cluster far from the origin.
        points = vectors[chunk_members] - vectors[chunk_members[:, :1]]
        sq_norms = np.einsum("gij,gij->gi", points, points)
        sq_distances = (
            sq_norms[:, :, None]
            + sq_norms[:, None, :]
            - 2 * points @ points.transpose(0, 2, 1)
        )
        group, i, j = np.nonzero(
            (sq_distances < radii[chunk_members][:, :, None])
            & (chunk_is_new[:, :, None] | chunk_is_new[:, None, :])
        )
        src = chunk_members[group, i]
        dst = chunk_members[group, j]
        is_valid = (src >= 0) & (dst >= 0) & (src != dst)
        candidates.append(
            (src[is_valid], dst[is_valid], sq_distances[group, i, j][is_valid])
        )
        if (num_buffered := num_buffered + len(group)) > _MAX_CELLS_PER_BATCH:
            candidates = [
                _top_k_neighbours(degree, *map(np.concatenate, zip(*candidates)))
            ]
            num_buffered = 0
    src, dst, distances = _top_k_neighbours(
        degree, *map(np.concatenate, zip(*candidates))
    )
    return _build_adjacency_lists(
        ids, src, ids[dst], distances, np.ones(len(src), bool)
    )


def _merge_candidate_links(block: pa.Table, degree: int) -> pa.Table:
    """Keep the nearest of each node's existing and candidate links. Only newly added links are marked ``fresh``."""
    rows, neighbours = flatten_lists(block["neighbours"])
    ids, src = np.unique(block["node"].to_numpy(), return_inverse=True)
    neighbour_ids, dst = np.unique(neighbours, return_inverse=True)
    distances = flatten_lists(block["distances"])[1]
    is_candidate = block["offered"].to_numpy()[rows]
    src, dst, distances, is_new = _top_k_neighbours(
        degree, src[rows], dst, distances, is_candidate
    )
    return _build_adjacency_lists(ids, src, neighbour_ids[dst], distances, is_new)


def _top_k_neighbours(
    degree: int,
    src: np.ndarray,
    dst: np.ndarray,
    distances: np.ndarray,
    *is_candidate: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the ``degree`` nearest distinct neighbours of each source node, sorted by source and distance.

    When deduplicating, an existing link takes precedence over a candidate.
    """
    edge_keys = src << 32 | dst << 1 | (is_candidate[0] if is_candidate else 0)
    order = np.argsort(edge_keys)
    order = order[np.diff(edge_keys[order] >> 1, prepend=-1) != 0]
    distance_ranks = np.empty(len(order), np.int64)
    distance_ranks[np.argsort(distances[order])] = np.arange(len(order))
    order = order[np.argsort(src[order] << 32 | distance_ranks)]
    sorted_src = src[order]
    in_top_k = np.concatenate(
        [
            np.ones(min(degree, len(order)), bool),
            sorted_src[degree:] != sorted_src[:-degree],
        ]
    )
    return tuple(
        column[order[in_top_k]] for column in (src, dst, distances, *is_candidate)
    )


def _build_adjacency_lists(
    ids: np.ndarray, src: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    unique_src, rows = np.unique(src, return_inverse=True)
    list_arrays = [
        build_list_array(rows, column, len(unique_src)) for column in columns
    ]
    return pa.table(
        [ids[unique_src], *list_arrays], ["node", "neighbours", "distances", "fresh"]
    )
