"""Locality-sensitive orderings of vectors using random hyperplane projections (Charikar, 2002)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reelworks.llm.batches import to_matrix
from reelworks.llm.corpus import bounded_sample
from reelworks.operators.ordered import with_sequential_ids

# Hyperplanes per tree. Each contributes one bit of a 64-bit long.
_TREE_DEPTH = 64


def compute_projection_orders(
    nodes: DataFrame, node_count: int, trees: int, sample_size: int = 256, seed: int = 0
) -> DataFrame:
    """Return the zero-based position (``place``) of each ``node`` in each ``tree``.

    ``nodes`` must be materialized and have ``node_count`` rows with a ``vector`` column.

    Each tree sorts vectors by which side of each hyperplane they fall on. Every hyperplane bisects two of
    ``sample_size`` sampled vectors. Any contiguous range of the ordering can serve as a leaf, so leaf sizes
    are balanced even for skewed data. Ties within a cell are broken by a per-tree hash.
    """
    if not node_count:
        return nodes.selectExpr("node", "0L AS tree", "0L AS place")
    sample = to_matrix(
        bounded_sample(nodes, "node", sample_size).toArrow().sort_by("node")["vector"]
    )
    points_a, points_b = sample[
        np.random.default_rng(seed).integers(len(sample), size=(2, trees * _TREE_DEPTH))
    ]
    normals = points_a - points_b
    offsets = np.einsum("ij,ij->i", normals, (points_a + points_b) / 2)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sign_bits = (to_matrix(batch["vector"]) @ normals.T > offsets).reshape(
                -1, _TREE_DEPTH
            )
            # Decode the bits as a Gray code so that consecutive cells differ by a single hyperplane.
            cells = (
                np.packbits(np.logical_xor.accumulate(sign_bits, axis=1))
                .view(">i8")
                .astype(np.int64)
            )
            node_ids = batch["node"].to_numpy().repeat(trees)
            tree_ids = np.tile(np.arange(trees), len(batch))
            yield pa.record_batch({"node": node_ids, "tree": tree_ids, "cell": cells})

    node_cells = nodes.mapInArrow(assign_cells, "node long, tree long, cell long")
    numbered = with_sequential_ids(
        node_cells,
        ["tree", "cell", xxhash64("tree", "node"), "node"],
        "number",
        last_id=-1,
    )
    return numbered.select("node", "tree", (col("number") % node_count).alias("place"))
