"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from reelworks.llm import bk_trees, queries, simhash
from tests.llm.support import (
    reference_connected_components,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(fingerprints: np.ndarray, radius: int) -> list[tuple]:
    return [
        *zip(
            *np.nonzero(
                np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
                <= radius
            )
        )
    ]


def generate_similar_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(6)
    fingerprints = [0, 2**64 - 1]
    for _ in range(count):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_returns_same_bucket_nodes_within_radius(radius, monkeypatch):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 10_000)
    fingerprints = generate_similar_fingerprints(600)
    buckets = np.arange(len(fingerprints)) // 250
    batches = bk_trees.search(
        bk_trees.build_forest(buckets[:500], fingerprints[:500]),
        buckets,
        fingerprints,
        radius,
    )
    expected = [
        (a, b)
        for a, b in find_pairs_within_radius(fingerprints, radius)
        if buckets[a] == buckets[b] < 2
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "nodes_per_bucket", [64, 0.01], ids=["narrow masks", "wide masks"]
)
def test_splitting_shards_preserves_connected_components(
    spark, monkeypatch, nodes_per_bucket
):
    monkeypatch.setattr(simhash, "NODES_PER_SHARD", 20)
    monkeypatch.setattr(simhash, "NODES_PER_BUCKET", nodes_per_bucket)
    fingerprints = generate_similar_fingerprints(800)
    edges = rows(
        simhash.link_fingerprints(
            make_df(spark, [*zip(fingerprints.tolist())], "fingerprint long")
        )
    )
    expected = reference_connected_components(
        fingerprints.tolist(),
        [
            (fingerprints[a], fingerprints[b])
            for a, b in find_pairs_within_radius(fingerprints, 4)
        ],
    )
    assert reference_connected_components(fingerprints.tolist(), edges) == expected


def test_dense_component_has_linear_edge_count(spark):
    edges_df = simhash.link_fingerprints(spark.range(4096).toDF("fingerprint"))
    assert 4095 <= edges_df.count() <= 10 * 4096


def test_sample_components_match_brute_force(spark, sample):
    doc_ids, texts = zip(*read_sample_rows(sample, "documents", "doc_id", "text"))
    fingerprints = np.array([*map(fingerprint, texts)], np.uint64)
    component_ids = reference_connected_components(
        doc_ids,
        [
            (doc_ids[a], doc_ids[b])
            for a, b in find_pairs_within_radius(fingerprints, 4)
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(doc_ids, fingerprints)
    ]
    assert rows(queries.near_duplicate_components(spark, sample)) == sorted(expected)


def test_edge_case_fingerprints_match_reference(spark):
    records = with_edge_case_rows(
        [
            "A\x0bb\x0cc\rd",
            "É\xa0b c",
            "a b c d e",
            "a b " * 9,
            generate_text(random.Random(1), 100_000),
        ]
    )
    actual = rows(
        simhash.fingerprint_documents(make_documents_df(spark, records)),
        "document.doc_id",
        "fingerprint",
    )
    assert {doc_id: value % 2**64 for doc_id, value in actual} == {
        doc_id: fingerprint(text) for doc_id, text in records
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(2), 3000)
    duplicates = [(5, text), (5, text), (None, text), (9, text + " more")]
    documents_df = make_documents_df(
        spark, [*duplicates, (7, None), (8, ""), (None, "alone"), (5, "other")]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert set(rows(deduplicated_df, "doc_id", "text")) == {
        (5, text),
        (5, "other"),
        (7, None),
        (None, "alone"),
    }
    assert deduplicated_df.count() == 4


def test_empty_input_returns_no_rows(no_documents):
    assert rows(simhash.find_near_duplicate_groups(no_documents)) == []
