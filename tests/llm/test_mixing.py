"""Tests for domain classification on held-out rows and for fitting sampling rates to target weights."""

import random
from collections import Counter
from math import sqrt

import pytest

from reelworks.llm import mixing, queries
from tests.llm.support import make_documents_df, make_df, read_sample_rows
from tests.support import rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LABEL_SCHEMA = "doc_id long, domain string"
DOMAIN_WORDS = {
    "cooking": ["salt", "pan", "boil", "the"],
    "sailing": ["mast", "tide", "knot", "the"],
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents (80% about cooking, two thirds from source "big") and a trained domain classifier."""
    rng = random.Random(7)
    domains = ["sailing" if doc_id % 5 == 0 else "cooking" for doc_id in range(600)]
    records = [
        (
            doc_id,
            " ".join(rng.choices(DOMAIN_WORDS[domain], k=rng.randint(1, 40))),
            "big" if doc_id % 3 else "small",
        )
        for doc_id, domain in enumerate(domains)
    ]
    records += [
        (600, "salt mast", None),
        (601, None, "big"),
        (602, "", None),
        (None, "tide", "big"),
        records[1],
    ]
    documents_df = make_documents_df(spark, records, DOCUMENT_SCHEMA)
    labels_df = make_df(
        spark,
        [
            *enumerate(domains[:300]),
            (0, "sailing"),
            (7, None),
            (None, "cooking"),
            (999, "x"),
        ],
        LABEL_SCHEMA,
    )
    return documents_df, mixing.train_domain_classifier(
        documents_df, labels_df, max_examples=200
    )


def expected_tokens(rate_rows: list) -> Counter:
    totals = Counter()
    for row in rate_rows:
        for group, share in (*row.posteriors.items(), (row.source, 1)):
            totals[group] += row.rate * row.tokens * share
    return totals


def test_expected_tokens_match_domain_and_source_weights(corpus):
    weights = {"cooking": 0.5, "sailing": 0.5}, {"big": 0.4, "small": 0.6}
    rate_rows = mixing.fit_sampling_rates(
        *corpus, *weights, budget=1.0, max_rate=10
    ).collect()
    total_tokens = sum(row.tokens for row in rate_rows)
    shares = {
        group: tokens / total_tokens
        for group, tokens in expected_tokens(rate_rows).items()
    }
    assert shares == pytest.approx(weights[0] | weights[1] | {None: 0}, abs=0.003)
    assert all(
        0 <= row.rate <= 10 and abs(row.copies - row.rate) < 1 for row in rate_rows
    )
    assert sum(row.copies * row.tokens for row in rate_rows) == pytest.approx(
        total_tokens, rel=0.08
    )

    rows_by_id = {row.document.doc_id: row for row in rate_rows}
    assert 0.05 < rows_by_id[600].posteriors["sailing"] < 0.95
    assert (rows_by_id[601].tokens, rows_by_id[601].posteriors["cooking"]) == (
        0,
        pytest.approx(0.8, abs=0.06),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_unreachable_target_samples_at_max_rate(corpus):
    documents_df, classifier = corpus
    mixed_df = mixing.sample_mixture(
        documents_df,
        classifier,
        source_weights={"small": 1},
        budget=1.0,
        max_rate=2,
        max_steps=8,
    )
    assert mixed_df.columns == documents_df.columns
    copy_counts = Counter(rows(mixed_df, "source", "doc_id"))
    assert [copy_counts["small", doc_id] for doc_id in range(0, 600, 3)] == [2] * 200
    assert (
        sum(count for (source, _), count in copy_counts.items() if source == "big")
        < 150
    )


def test_sample_is_classified_and_weighted_by_sqrt_of_domain_size(spark, sample):
    languages = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    labelled_ids = {
        doc_id for (doc_id,) in read_sample_rows(sample, "labels", "doc_id")
    }
    rate_rows = queries.mixture_rates(spark, sample).collect()
    assert len(rate_rows) == len(languages)
    is_correct = [
        row.posteriors[languages[row.doc_id]] > 0.5
        for row in rate_rows
        if row.doc_id not in labelled_ids
    ]
    assert sum(is_correct) > 0.9 * len(is_correct)
    domain_tokens = {
        domain: sum(row.tokens * row.posteriors[domain] for row in rate_rows)
        for domain in rate_rows[0].posteriors
    }
    scale = 0.5 * sum(domain_tokens.values()) / sum(map(sqrt, domain_tokens.values()))
    totals = expected_tokens(rate_rows)
    assert all(
        totals[domain] == pytest.approx(scale * sqrt(tokens), rel=0.01)
        for domain, tokens in domain_tokens.items()
    )


def test_empty_labels_yield_unknown_domain_and_full_token_counts(spark):
    documents_df = make_documents_df(
        spark, [(1, "Über—all " * 400_000, "a"), (2, "two words", "a")], DOCUMENT_SCHEMA
    )
    rates_df = mixing.fit_sampling_rates(
        documents_df,
        mixing.train_domain_classifier(documents_df, make_df(spark, [], LABEL_SCHEMA)),
    )
    assert rows(rates_df, "tokens", "posteriors", "rate") == [
        (size, [("unknown", 1.0)], 0.5) for size in (2, 800_000)
    ]


def test_many_equal_sized_sources_get_same_rate(spark):
    documents_df = make_documents_df(
        spark,
        [(doc_id, "salt pan", f"site{doc_id}") for doc_id in range(10_000)],
        DOCUMENT_SCHEMA,
    )
    rates_df = mixing.fit_sampling_rates(
        documents_df,
        mixing.train_domain_classifier(documents_df, make_df(spark, [], LABEL_SCHEMA)),
    )
    assert Counter(round(row.rate, 3) for row in rates_df.collect()) == {0.5: 10_000}


@pytest.mark.usefixtures("without_broadcasts")
def test_many_sources_including_null_are_weighted_by_sqrt_of_size(spark):
    sizes = {f"site{index}": 1 + index % 9 for index in range(1500)} | {None: 2, "": 7}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    documents_df = make_documents_df(
        spark,
        [(doc_id, "salt", source) for doc_id, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    classifier = mixing.train_domain_classifier(
        documents_df, make_df(spark, [], LABEL_SCHEMA)
    )
    totals = expected_tokens(
        mixing.fit_sampling_rates(documents_df, classifier, budget=0.25).collect()
    )
    scale = 0.25 * len(sources) / sum(map(sqrt, sizes.values()))
    assert all(
        totals[source] == pytest.approx(scale * sqrt(size), rel=0.001)
        for source, size in sizes.items()
    )


def test_rejects_invalid_weights(corpus):
    with pytest.raises(ValueError, match="knows no domain"):
        mixing.fit_sampling_rates(*corpus, {"chess": 1})
    with pytest.raises(ValueError, match="negative"):
        mixing.fit_sampling_rates(*corpus, {"cooking": -1})


def test_empty_input_returns_no_rows(corpus, no_documents):
    assert rows(mixing.sample_mixture(no_documents, corpus[1])) == []
