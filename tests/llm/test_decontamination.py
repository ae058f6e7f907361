"""Test the prefix-filtered decontamination join against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import duckdb
import pytest

from reelworks.llm import decontamination, queries
from reelworks.llm.queries_sql import BENCHMARK_OVERLAP
from tests.llm.support import (
    ascii_lower,
    sha256_hex,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import rows

ITEM_SCHEMA = "item_id long, text string"

pytestmark = pytest.mark.usefixtures("without_python")


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_overlaps(
    records: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(
            max(len(tokenize_words(text)) - ngram_size + 1, 1)
            if tokenize_words(text)
            else 0
        ):
            item_ids_by_ngram[tokenize_words(text)[start : start + ngram_size]].add(
                item_id
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in dict.fromkeys(records):
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(item_ids),
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return sorted(results, key=lambda result: (result[0] is None, result))


def test_sample_overlap_matches_brute_force_and_sql(spark, sample):
    records = read_sample_rows(sample, "documents", "doc_id", "text")
    benchmark = read_sample_rows(sample, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            len(matched_positions),
            len(item_ids),
            sha256_hex(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, num_words, matched_positions, item_ids, is_contaminated in expected_overlaps(
            records, benchmark, 13
        )
    ]
    assert any(row[-1] for row in expected)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        sql_rows = sorted(connection.sql(BENCHMARK_OVERLAP).fetchall())
    assert rows(queries.benchmark_overlap(spark, sample)) == expected == sql_rows


@pytest.mark.parametrize(
    "path", ["without_python", "without_broadcasts"], ids=["broadcast", "shuffled"]
)
def test_short_duplicate_and_edge_case_items_match_brute_force(spark, request, path):
    request.getfixturevalue(path)
    rng = random.Random(5)
    items = [
        (item_id, generate_text(rng, rng.randint(3, 9), vocabulary=4))
        for item_id in range(8)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (23, "WORD"),
        (24, "Ünï, 中文"),
        (None, "without any"),
    ]
    texts = [
        generate_text(rng, rng.randint(1, 60), vocabulary=4).title() for _ in range(150)
    ]
    texts += [
        "x " * 19 + "word",
        "x " * 20 + "word",
        "ünï 中文",
        "x " * 100_000 + items[2][1],
    ]
    records = with_edge_case_rows(texts)
    result_df = decontamination.find_contamination(
        make_documents_df(spark, records),
        make_documents_df(spark, items, ITEM_SCHEMA),
        5,
    )
    assert rows(
        result_df, "document.doc_id", *result_df.columns[1:]
    ) == expected_overlaps(records, items, 5)


def test_only_contaminated_rows_are_dropped(spark):
    input_df = make_documents_df(
        spark,
        [
            (1, "the answer"),
            (1, "same id, other text"),
            (None, "The Answer!"),
            (None, None),
        ],
    )
    result_df = decontamination.drop_contaminated(
        input_df, make_documents_df(spark, [(1, "the answer")], ITEM_SCHEMA)
    )
    assert result_df.columns == input_df.columns
    assert rows(result_df, "doc_id", "text") == [
        (1, "same id, other text"),
        (None, None),
    ]


def test_empty_tables(spark, no_documents):
    result_df = decontamination.find_contamination(
        make_documents_df(spark, [(1, "a b")]),
        make_documents_df(spark, [], ITEM_SCHEMA),
    )
    assert rows(result_df.drop("document")) == [(2, [], [], False)]
    assert (
        rows(
            decontamination.find_contamination(
                no_documents, make_documents_df(spark, [(1, "a")], ITEM_SCHEMA)
            )
        )
        == []
    )
