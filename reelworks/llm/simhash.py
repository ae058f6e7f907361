"""Near-duplicate document detection using SimHash and BK-trees.

A single BK-tree visits a fixed fraction of random fingerprints per query, which is quadratic overall.
To avoid this, the bits are split into more blocks than the Hamming radius, fingerprints that match on
a combination of blocks share a bucket (Manku, Jain and Das Sarma, 2007), and each bucket gets its own
small tree. Bucketing introduces no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelworks.llm import bk_trees
from reelworks.llm.corpus import (
    broadcast_if_small,
    join_documents,
    document_key_ddl,
    select_keyed_texts,
    stored,
)
from reelworks.llm.expressions import shingle_hashes
from reelworks.operators.graph import connected_components
from reelworks.operators.ranking import first_per_group

NODES_PER_BUCKET = 64
NODES_PER_SHARD = 2048


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``document`` key and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles, including
    duplicates. A text shorter than ``shingle_words`` is a single shingle. Null or wordless texts hash to zero.
    """
    hashed = select_keyed_texts(documents).select(
        "document", shingle_hashes(col("text"), shingle_words).alias("hashes")
    )
    return hashed.mapInArrow(
        _majority_bits, f"{document_key_ddl(hashed)}, fingerprint long"
    )


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        majorities = np.empty((len(batch), 64), bool)
        for row, hashes in enumerate(batch["hashes"]):
            bits = np.unpackbits(hashes.values.to_numpy().view(np.uint8)).reshape(
                -1, 64
            )
            majorities[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        yield pa.record_batch(
            [batch["document"], np.packbits(majorities).view(np.int64)],
            ["document", "fingerprint"],
        )


def link_fingerprints(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all ``fingerprint`` values within Hamming distance ``radius``.

    ``fingerprints`` must be deduplicated and materialized.

    Buckets are hashed into shards. An oversized shard is split into pieces with one forest each. Every
    piece probes its own forest and those of lower-numbered pieces, with each pair as a separate unit of
    work. Forests are broadcast if small and joined by shard otherwise. Each task returns a spanning
    forest of its matches, which avoids emitting all pairs for a large group of near-duplicates.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"the radius must be from 0 to 31 bits, not {radius}")
    count = fingerprints.count()
    masks = _bucket_masks(count, radius)
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    shard = pmod("bucket", lit(count * len(masks) // NODES_PER_SHARD + 1))
    entries = fingerprints.select(
        "fingerprint", explode(buckets).alias("bucket")
    ).withColumn("shard", shard)
    piece_counts = stored(
        entries.groupBy("shard").agg(
            ceil(F.count("*") / (2 * NODES_PER_SHARD)).alias("pieces")
        )
    )
    salt = pmod(xxhash64("fingerprint"), "pieces")
    salted = entries.join(broadcast_if_small(piece_counts), "shard").withColumn(
        "piece", salt
    )
    forest_ddl = ", ".join(f"{name} array<long>" for name in bk_trees.Forest._fields)
    forests = stored(
        salted.groupBy("shard", "piece").applyInArrow(
            _build_forest_table, f"shard long, piece long, {forest_ddl}"
        )
    )

    probes = forests.select(
        "shard",
        col("piece").alias("own_piece"),
        explode(sequence(lit(0), "piece")).alias("piece"),
        col("buckets").alias("probe_buckets"),
        col("fingerprints").alias("probes"),
    )
    search_pairs = probes.join(
        broadcast_if_small(forests), ["shard", "piece"]
    ).repartition("shard", "piece", "own_piece")
    return search_pairs.mapInArrow(
        partial(_search_forests, radius=radius), "a long, b long"
    ).distinct()


def _bucket_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that fingerprints within ``radius`` match on at least one. Masks widen as ``count`` grows."""
    blocks_per_mask = 1
    while count > NODES_PER_BUCKET * 2 ** (
        64 * blocks_per_mask / (radius + blocks_per_mask)
    ):
        blocks_per_mask += 1
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + blocks_per_mask))
        for start in range(radius + blocks_per_mask)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_forest_table(key: tuple[pa.Scalar, ...], piece: pa.Table) -> pa.Table:
    nodes = piece.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")])
    forest = bk_trees.build_forest(
        nodes["bucket"].to_numpy(), nodes["fingerprint"].to_numpy()
    )
    return pa.table(
        [[value] for value in (*key, *forest)], ["shard", "piece", *forest._fields]
    )


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(
            *batch.select(["probe_buckets", "probes", *bk_trees.Forest._fields]).columns
        ):
            buckets, probes, *forest = (field.values.to_numpy() for field in row)
            a, b = bk_trees.find_spanning_edges(
                bk_trees.Forest(*forest), buckets, probes, radius
            )
            yield pa.record_batch({"a": a, "b": b})


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, and the key of its group's canonical document (``keeper``).

    Groups are the connected components of fingerprints within Hamming distance ``radius``. The canonical
    document has the smallest ``doc_id``, nulls last. Null and empty texts form one group. Duplicate
    rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = stored(fingerprint_documents(documents, shingle_words))
    sort_key = struct(isnull("document.doc_id").alias("has_no_id"), "document")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        stored(link_fingerprints(distinct.select("fingerprint"), radius))
    )
    members = stored(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives = stored(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    representative_lookup = members.join(representatives, "component").select(
        "fingerprint", "leader"
    )
    canonical_key = coalesce("leader", "first").document.alias("keeper")
    canonical_lookup = distinct.join(
        representative_lookup, "fingerprint", "left"
    ).select("fingerprint", canonical_key)
    return fingerprints.join(stored(canonical_lookup), "fingerprint").select(
        "document", "fingerprint", "keeper"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, even if the canonical row is duplicated."""
    groups = find_near_duplicate_groups(documents, **options)
    row_counts = groups.groupBy(
        "document", (col("document") == col("keeper")).alias("kept")
    ).count()
    duplicate_keys = stored(row_counts.where("NOT kept OR count > 1").drop("count"))
    unique_rows = join_documents(documents, duplicate_keys, "anti").select("row.*")
    if duplicate_keys.where("kept").isEmpty():
        return unique_rows
    repeated_rows = join_documents(documents, duplicate_keys.where("kept"), "inner")
    return unique_rows.union(
        first_per_group(
            repeated_rows, ["document"], [col("row").cast("string")]
        ).select("row.*")
    )
