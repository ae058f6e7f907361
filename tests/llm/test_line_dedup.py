"""Test banded edit distance against full Levenshtein, and the segment join against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from reelworks.llm import line_dedup, queries
from reelworks.llm.edit_distance import banded_edit_distance
from tests.llm.support import (
    reference_connected_components,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("without_python")


def levenshtein(left: str, right: str) -> int:
    previous_row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def apply_random_edits(rng: random.Random, text: str, max_edits: int) -> str:
    """Apply up to ``max_edits`` random character insertions, deletions or substitutions."""
    for _ in range(max_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_banded_distance_matches_levenshtein_up_to_limit(spark):
    rng, limits = random.Random(10), (0, 1, 2, 5)
    texts = [
        "".join(rng.choices("ab😀", k=rng.randint(0, 14) * rng.choice([1, 1, 1, 6])))
        for _ in range(1500)
    ]
    pairs = [(text, apply_random_edits(rng, text, rng.randint(0, 8))) for text in texts]
    distance_cols = [
        banded_edit_distance(col("a"), col("b"), limit).alias(str(limit))
        for limit in limits
    ]
    for a, b, *actual in rows(
        make_df(spark, pairs, "a string, b string").select("*", *distance_cols)
    ):
        distance = levenshtein(a, b)
        assert actual == [min(distance, limit + 1) for limit in limits]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("max_edits", [2, 3])
def test_duplicate_clusters_match_brute_force(spark, monkeypatch, max_edits):
    monkeypatch.setattr(line_dedup, "LINES_PER_TILE", 2)
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcdé", k=length))
        for length in (4, 5, 9, 16, 17, 31, 32, 33, 48) * 6
    ]
    lines = [
        apply_random_edits(rng, original, rng.randint(0, 4))
        for original in originals * 4
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if a == b
        or (
            min(len(a), len(b)) >= 4
            and abs(len(a) - len(b)) <= max_edits
            and levenshtein(a, b) <= max_edits
        )
    ]
    canonical_by_line = reference_connected_components(range(len(lines)), edges)
    expected = [
        (*divmod(line, 4), *divmod(canonical, 4))
        for line, canonical in canonical_by_line.items()
        if line != canonical
    ]
    input_df = make_documents_df(
        spark,
        [
            (start // 4, "\n".join(lines[start : start + 4]))
            for start in range(0, len(lines), 4)
        ],
    )
    duplicates_df = line_dedup.find_duplicate_lines(input_df, max_edits, shortest=4)
    assert (
        rows(
            duplicates_df,
            "place.document.doc_id",
            "place.line",
            "kept.document.doc_id",
            "kept.line",
        )
        == expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_long_lines_within_one_word_edit_are_duplicates(spark):
    # Each synthetic line is followed by a deliberately edited copy.
    rng = random.Random(12)
    duplicate_pairs = []
    distinct_pairs = []
    for num_words in (10, 11, 12, 60):
        for position in range(num_words + 1):
            for num_deleted, inserted_words in (
                (1, ["x" * rng.randint(3, 80)]),
                (0, ["added"]),
                (1, []),
            ):
                words = generate_text(rng, num_words).split()
                edited_words = (
                    words[:position] + inserted_words + words[position + num_deleted :]
                )
                (duplicate_pairs if len(edited_words) >= 10 else distinct_pairs).append(
                    (words, edited_words)
                )
        words = generate_text(rng, num_words).split()
        distinct_pairs.append((words, words[:-2] + ["something", "else"]))
    texts = [
        "\n".join(map(" ".join, pair)) for pair in duplicate_pairs + distinct_pairs
    ]
    duplicates_df = line_dedup.find_duplicate_lines(
        make_documents_df(spark, [*enumerate(texts)])
    )
    expected = [(doc_id, 1, doc_id, 0) for doc_id in range(len(duplicate_pairs))]
    assert (
        rows(
            duplicates_df,
            "place.document.doc_id",
            "place.line",
            "kept.document.doc_id",
            "kept.line",
        )
        == expected
    )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text(random.Random(11), 30_000)
    cases = [
        (
            1,
            "Accept all cookies\n\n1 + 2\n\nAccept all cookies",
            "Accept all cookies\n\n1 + 2\n",
        ),
        (2, "Accept al cookies!\n3 + 4\n1 + 2\n ", "3 + 4\n "),
        (2, "Accept al cookies!\n3 + 4\n1 + 2\n ", "3 + 4\n "),
        (3, None, None),
        (4, "", ""),
        (5, f"X{long_line}Y", ""),
        (None, long_line, long_line),
    ]
    input_df = make_documents_df(spark, [row[:2] for row in cases])
    deduplicated_df = line_dedup.drop_duplicate_lines(
        input_df.withColumn("removed_lines", lit("old"))
    )
    assert deduplicated_df.columns == [*input_df.columns, "removed_lines"]
    assert rows(deduplicated_df, "doc_id", "text") == [row[::2] for row in cases]
    assert deduplicated_df.where("doc_id = 2").first().removed_lines == [
        (0, 1, 0),
        (2, 1, 2),
    ]


def test_sample_deduplication_keeps_only_first_occurrences(spark, sample):
    original_lines = {
        doc_id: text.split("\n")
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    }
    deduplicated_rows = queries.deduplicated_lines(spark, sample).collect()
    canonical_by_duplicate = {
        (row.doc_id, entry.line): entry[1:]
        for row in deduplicated_rows
        for entry in row.removed_lines
    }
    assert canonical_by_duplicate and all(
        canonical < duplicate and canonical not in canonical_by_duplicate
        for duplicate, canonical in canonical_by_duplicate.items()
    )
    expected_lines = {
        doc_id: [
            line
            for index, line in enumerate(lines)
            if (doc_id, index) not in canonical_by_duplicate
        ]
        for doc_id, lines in original_lines.items()
    }
    assert {row.doc_id: row.text for row in deduplicated_rows} == {
        doc_id: "\n".join(lines) for doc_id, lines in expected_lines.items()
    }
    non_blank_lines = [
        line for lines in expected_lines.values() for line in lines if line.strip()
    ]
    assert len(non_blank_lines) == len(set(non_blank_lines))


def test_empty_input_returns_no_rows(no_documents):
    assert rows(line_dedup.drop_duplicate_lines(no_documents)) == []
