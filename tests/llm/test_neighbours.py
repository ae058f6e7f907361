"""Tests for nearest-neighbour graph construction and search against a brute-force reference."""

import numpy as np
import pytest

from reelworks.llm import queries
from reelworks.llm.neighbour_graph import build_graph
from reelworks.llm.neighbours import find_nearest_neighbours
from reelworks.llm.projections import compute_projection_orders
from tests.llm.support import make_documents_df, make_df, read_sample_rows
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list], query_id: int, query_vector: list, k: int
) -> list[tuple]:
    distances = (
        (float(np.linalg.norm(np.subtract(vector, query_vector))), vec_id)
        for vec_id, vector in vectors.items()
    )
    return sorted(entry for entry in distances if entry[1] != query_id)[:k]


def test_sample_search_has_high_recall_and_exact_distances(spark, sample):
    vectors = dict(read_sample_rows(sample, "embeddings", "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for _, vec_id in brute_force_knn(vectors, query_id, vectors[query_id], 10)
    }
    actual = rows(
        queries.embedding_neighbours(spark, sample),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 11)
    ]
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.95 * len(expected)
    exact_distances = [
        np.linalg.norm(np.subtract(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_distances, rel=1e-12)


@pytest.mark.usefixtures("without_broadcasts")
def test_nn_descent_finds_true_neighbours_and_beam_widens_for_unseen_queries(spark):
    points = np.random.default_rng(3).normal(size=(1520, 6)) + 1e6
    vectors = dict(enumerate(points[:1500].tolist()))
    query_vectors = dict(enumerate(points[1500:].tolist(), 5000))
    graph = build_graph(
        make_documents_df(spark, [*vectors.items()], EMBEDDING_SCHEMA), degree=10
    )
    adjacency = dict(rows(graph.links))
    assert adjacency.keys() == vectors.keys()
    has_edge = [
        vec_id in adjacency[node]
        for node in range(50)
        for _, vec_id in brute_force_knn(vectors, node, vectors[node], 10)
    ]
    assert np.mean(has_edge) > 0.95

    neighbours_df = find_nearest_neighbours(
        graph,
        make_documents_df(spark, [*query_vectors.items()], EMBEDDING_SCHEMA),
        k=3,
        beam=1,
        min_recall=1.0,
    )
    expected = [
        (query_id, vec_id)
        for query_id, vector in query_vectors.items()
        for _, vec_id in brute_force_knn(vectors, query_id, vector, 3)
    ]
    assert rows(neighbours_df, "query_id", "vec_id") == sorted(expected)


def test_projection_orders_rank_all_nodes_and_preserve_cluster_locality(spark):
    rng = np.random.default_rng(4)
    points = (
        rng.normal(size=(20, 8)).repeat(30, axis=0)
        + rng.normal(size=(600, 8)) * 1e-9
        + 1000
    )
    nodes_df = make_df(
        spark, [*enumerate(points.tolist())], "node long, vector array<double>"
    )
    orders = np.array(
        rows(compute_projection_orders(nodes_df, 600, trees=3), "tree", "place", "node")
    ).reshape(3, 600, 3)
    for _, positions, node_ids in orders.transpose(0, 2, 1):
        assert positions.tolist() == sorted(node_ids) == [*range(600)]
        assert np.count_nonzero(np.diff(node_ids // 30)) < 60


def test_recall_stays_high_with_many_near_duplicates(spark):
    rng = np.random.default_rng(5)
    points = np.vstack(
        [rng.normal(size=(1200, 8)), 1 + rng.normal(size=(600, 8)) * 1e-5]
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_documents_df(spark, [*vectors.items()], EMBEDDING_SCHEMA)
    graph = build_graph(embeddings_df, degree=8)
    assert all(8 <= len(neighbours) <= 16 for _, neighbours in rows(graph.links))
    actual = rows(
        find_nearest_neighbours(graph, embeddings_df.where("vec_id % 100 = 0")),
        "query_id",
        "vec_id",
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 1800, 100)
        for _, vec_id in brute_force_knn(vectors, query_id, vectors[query_id], 10)
    }
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    records = [(vec_id, [1.0, 1.0]) for vec_id in range(100, 400)] + [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, 3.0]),
    ]
    embeddings_df = make_documents_df(
        spark,
        records + [*enumerate(invalid_vectors, 10), (None, [1.0, 2.0])],
        EMBEDDING_SCHEMA,
    )
    graph = build_graph(embeddings_df)
    neighbours_df = find_nearest_neighbours(
        graph, embeddings_df.where("vec_id <= 100 AND vec_id != 2"), k=2
    )
    expected = [
        (1, 1, 2, 1.0),
        (1, 2, 100, 1.0),
        (100, 1, 101, 0.0),
        (100, 2, 102, 0.0),
    ]
    assert rows(neighbours_df.drop("sample_recall")) == expected
    assert (
        find_nearest_neighbours(graph, embeddings_df.where("vec_id = 2"), k=500).count()
        == 301
    )


@pytest.mark.parametrize("records", [[], [(1, [1.0])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, records):
    embeddings_df = make_documents_df(spark, records, EMBEDDING_SCHEMA)
    assert (
        rows(find_nearest_neighbours(build_graph(embeddings_df), embeddings_df)) == []
    )
