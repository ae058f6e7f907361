"""BK-trees over 64-bit fingerprints, stored in flat arrays for vectorised level-by-level processing.

A shard holds one tree per bucket. Nodes are sorted by bucket, and the first node in each bucket is the
root. An edge is encoded as ``parent * 65 + distance``, so a node's children within a distance range
form a contiguous slice of the sorted edges.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelworks.llm.batches import expand_ranges

_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 2_000_000

Pairs = tuple[np.ndarray, np.ndarray]


class Forest(NamedTuple):
    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> Forest:
    """Build the trees level by level. The first node at each distance from a parent becomes its child."""
    nodes = np.arange(len(buckets))
    parents = np.searchsorted(buckets, buckets)
    edges, children = [nodes[:0]], [nodes[:0]]
    while (is_pending := nodes != parents).any():
        nodes = nodes[is_pending]
        parents = parents[is_pending]
        candidate_edges = parents * _NUM_DISTANCES + _hamming_distance(
            fingerprints[nodes], fingerprints[parents]
        )
        unique_edges, first_indices, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges.append(unique_edges)
        children.append(nodes[first_indices])
        parents = nodes[first_indices][inverse]
    order = np.argsort(all_edges := np.concatenate(edges))
    return Forest(
        buckets, fingerprints, all_edges[order], np.concatenate(children)[order]
    )


def search(
    forest: Forest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[Pairs]:
    """Yield batches of (probe, node) index pairs within ``radius``. Each probe searches only its own bucket's tree.

    At a node at distance d, the triangle inequality prunes all edges outside [d - radius, d + radius].
    """
    roots, tree_ends = (
        np.searchsorted(forest.buckets, buckets, side) for side in ("left", "right")
    )
    probes_with_tree = np.flatnonzero(tree_ends > roots)
    batch_ids = np.cumsum((tree_ends - roots)[probes_with_tree]) // _VISITS_AT_ONCE
    for probes in np.split(probes_with_tree, np.flatnonzero(np.diff(batch_ids)) + 1):
        nodes = roots[probes]
        while len(probes):
            distance = _hamming_distance(
                fingerprints[probes], forest.fingerprints[nodes]
            )
            yield probes[distance <= radius], nodes[distance <= radius]
            lower = nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            upper = nodes * _NUM_DISTANCES + np.minimum(
                distance + radius + 1, _NUM_DISTANCES
            )
            visits, edges = expand_ranges(
                np.searchsorted(forest.edges, lower),
                np.searchsorted(forest.edges, upper),
            )
            probes = probes[visits]
            nodes = forest.children[edges]


def find_spanning_edges(
    forest: Forest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Pairs:
    """Find the matches' connected components with union-find. Return a (root, member) edge per non-root fingerprint."""
    values, inverse = np.unique(
        np.concatenate([fingerprints, forest.fingerprints]), return_inverse=True
    )
    parents = np.arange(len(values))
    for probes, nodes in search(forest, buckets, fingerprints, radius):
        left = inverse[probes]
        right = inverse[len(fingerprints) + nodes]
        while (needs_union := parents[left] != parents[right]).any():
            left = parents[left[needs_union]]
            right = parents[right[needs_union]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
    non_roots = np.flatnonzero(parents != np.arange(len(values)))
    return values[parents[non_roots]], values[non_roots]
