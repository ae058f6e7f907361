"""Tests for block-max search against brute force and toxicity scores on held-out labels. Insults are synthetic."""

import random
from pathlib import Path

import numpy as np
import pytest

from reelworks.llm import block_max, queries, toxicity
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_index_returns_exact_top_k_and_breaks_ties_by_lowest_id():
    rng = np.random.default_rng(8)
    # Multiples of 0.25 sum without floating-point error, so ties are exact.
    vectors = (
        rng.integers(1, 5, (5000, 40))
        / 4
        * (rng.random((5000, 40)) < np.geomspace(0.0001, 0.4, 40))
    )
    index = block_max.build_index(*np.nonzero(vectors), vectors[vectors > 0], 40)
    for query in [*vectors[:200], *np.eye(40)]:
        dot_products = vectors @ query
        expected = [
            example_id
            for example_id in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[example_id] > 0
        ]
        example_ids, scores = block_max.search_top_k(
            index, np.flatnonzero(query), query[query > 0], 7
        )
        assert (example_ids.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_held_out_sample_scores_are_accurate_and_calibrated(spark, sample):
    # Only the larger sample has more than a handful of toxic examples in every language.
    sample_dir = str(Path(sample).with_name("sf0.1"))
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    held_out = {row.doc_id: row for row in scored_rows if row.held_out}
    assert not held_out.keys() & {
        example.doc_id for row in scored_rows for example in row.evidence
    }
    eval_rows = [
        (labels[doc_id], row.score, row.predicted)
        for doc_id, row in held_out.items()
        if doc_id in labels
    ]
    y_true, y_score, y_pred = np.array(eval_rows).T
    assert 2 * (y_true * y_pred).sum() / (y_true + y_pred).sum() > 0.85
    assert np.mean((y_score - y_true) ** 2) < 0.3 * y_true.var()


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Every fifth document contains an insult, and the first 200 are labelled."""
    rng = random.Random(9)
    insults = [
        (
            rng.choice(["Blorp!", "snarkhead", "snarkface blorp"])
            if doc_id % 5 == 0
            else ""
        )
        for doc_id in range(300)
    ]
    texts = [f"{generate_text(rng, 60)} {insult}" for insult in insults]
    texts += ["you “SNARKNOSE”", generate_text(rng, 200_000) + " blorp"]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (250, None),
        (None, 1),
        (999, 1),
    ]
    return make_documents_df(spark, with_edge_case_rows(texts)), make_documents_df(
        spark, labels, LABEL_SCHEMA
    )


def test_evidence_has_exact_cosine_similarities_of_nearest_examples(corpus):
    scored_rows = toxicity.score_toxicity(*corpus, neighbours=100).collect()
    rows_by_id = {row.document.doc_id: row for row in scored_rows}
    vocabulary = sorted({term for row in scored_rows for term in row.terms})
    idf = {
        term: 1
        + np.log(
            (1 + len(scored_rows)) / (1 + sum(term in row.terms for row in scored_rows))
        )
        for term in vocabulary
    }

    def to_unit_vector(row) -> np.ndarray:
        vector = np.array([idf[term] * (term in row.terms) for term in vocabulary])
        return vector / np.linalg.norm(vector)

    assert {"blorp", "snar*"} <= set(vocabulary) and all(
        term.startswith(("blor", "snar")) for term in vocabulary
    )
    for row in scored_rows:
        similarities = [example.similarity for example in row.evidence]
        assert similarities == pytest.approx(
            [
                to_unit_vector(row) @ to_unit_vector(rows_by_id[example.doc_id])
                for example in row.evidence
            ]
        )
        assert similarities == sorted(similarities, reverse=True) and bool(
            similarities
        ) == (row.score > 0.5)


@pytest.mark.usefixtures("without_broadcasts")
def test_drops_toxic_rows_and_keeps_clean_and_edge_case_rows(corpus):
    documents_df, labels_df = corpus
    filtered_df = toxicity.drop_toxic(
        documents_df, labels_df, max_examples=190, max_postings=60
    )
    assert rows(filtered_df) == rows(
        documents_df.where("text IS NULL OR NOT lower(text) RLIKE 'blorp|snark'")
    )


def test_all_documents_score_as_non_toxic_without_labels(spark, corpus):
    scored_df = toxicity.score_toxicity(
        corpus[0], make_documents_df(spark, [], LABEL_SCHEMA)
    )
    ((score, evidence),) = rows(scored_df.select("score", "evidence").distinct())
    assert 0 < score < 0.05 and evidence == []


def test_empty_input_returns_no_rows(corpus, no_documents):
    assert rows(toxicity.score_toxicity(no_documents, corpus[1])) == []
