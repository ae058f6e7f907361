"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest

from reelworks.llm import personal_data, queries
from tests.llm.support import (
    sha256_hex,
    make_documents_df,
    make_df,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("without_python")


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(pii_df) -> list[tuple]:
    return [
        (row.document.doc_id, [span[:3] for span in row.spans])
        for row in pii_df.collect()
    ]


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        *"01 .-+@_(a😀\n",
        "255",
        "256",
        "007",
        "1.2.3",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010-99",
    ]
    records = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    )
    detections = collect_spans(
        personal_data.find_personal_data(make_documents_df(spark, records))
    )
    format_matches = [
        (doc_id, [span for span in spans if span[0] in REFERENCE_PII_FORMATS])
        for doc_id, spans in detections
    ]
    assert sorted(format_matches, key=str) == sorted(
        ((doc_id, find_reference_spans(text)) for doc_id, text in records), key=str
    )


def test_sample_span_counts_and_digests_match_reference(spark, sample):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_FORMATS
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256_hex(",".join("{}:{}:{}".format(*span) for span in spans)),
            )
        )
    assert rows(queries.personal_data_spans(spark, sample).drop("spans")) == sorted(
        expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_bootstraps_patterns_from_seeds_in_two_passes_and_ignores_weak_patterns(spark):
    texts = [f"Please ring +1 555 010 {number:04}" for number in range(40)]
    texts += [f"Please ring 020 7946 {number:04}" for number in range(10)]
    texts += [f"Fax: 020 7946 {number:04}" for number in (*range(10), 777)]
    texts += [f"see +1 555 010 {number:04}" for number in range(3)] + [
        "see v2.14.1",
        "see B-52000",
    ]
    texts += ["copied +1 555 010 0004"] * 50 + ["copied ISO-9001"]
    texts += [f"badge EMP-{number:03}" for number in range(11)]
    badges = [(f"EMP-{number:03}", "staff") for number in range(10)]
    seeds_df = make_df(spark, [*badges, (None, "x")], "value string, kind string")
    detections = collect_spans(
        personal_data.find_personal_data(
            make_documents_df(spark, [*enumerate(texts)]), seeds_df
        )
    )
    spans_by_text = {texts[doc_id]: spans for doc_id, spans in detections}
    assert spans_by_text["Please ring +1 555 010 0007"] == [("phone", 12, 27)]
    assert spans_by_text["Please ring 020 7946 0003"] == [("phone_like", 12, 25)]
    assert spans_by_text["Fax: 020 7946 0777"] == [("phone_like", 5, 18)]
    assert (spans_by_text["badge EMP-009"], spans_by_text["badge EMP-010"]) == (
        [("staff", 6, 13)],
        [("staff_like", 6, 13)],
    )
    assert spans_by_text["see v2.14.1"] == spans_by_text["copied ISO-9001"] == []


def test_scans_long_runs_and_many_matches_without_truncation(spark):
    texts = [
        fragment * 200_000 + " x@example.org" for fragment in ("a", "1", "1 ", "a.")
    ] + ["x@example.org " * 20_000]
    spans_by_id = dict(
        collect_spans(
            personal_data.find_personal_data(
                make_documents_df(spark, [*enumerate(texts)])
            )
        )
    )
    assert [spans_by_id[doc_id] for doc_id in range(4)] == [
        [("email", len(text) - 13, len(text))] for text in texts[:4]
    ]
    assert spans_by_id[4] == [
        ("email", start, start + 13) for start in range(0, len(texts[4]), 14)
    ]


def test_redaction_merges_overlapping_spans_and_preserves_columns(spark):
    texts = [
        "😀 a@example.org, 10.0.0.1",
        "to x@10.0.0.1 now",
        'password = "hunter22x"!',
        "nothing",
        None,
    ]
    documents_df = make_documents_df(spark, [*enumerate(texts)])
    redacted_df = personal_data.redact(documents_df)
    assert redacted_df.columns == documents_df.columns
    expected = [
        "😀 [email], [ip]",
        "to [email] now",
        'password = "[secret]"!',
        "nothing",
        None,
    ]
    assert rows(redacted_df, "doc_id", "text") == [*enumerate(expected)]


def test_detects_secrets_without_digits_by_keyword_or_format(spark):
    # These credentials are synthetic test data.
    keys = ["AKIA" + "X" * 16, "ghp_" + "x" * 36, "xoxb-" + "x" * 10, "sk-" + "x" * 20]
    expected = {f"use {key}.": [key] for key in keys} | {
        "password = correcthorse": ["correcthorse"],
        '😀 {"API Key": "OpenSesame"} in room 12': ["OpenSesame"],
        "db1_passwd=swordfish": ["swordfish"],
        "secret: token=hunter22x": ["hunter22x"],
        "secret: token=swordfish": ["swordfish"],
        "the password remains unchanged, note: nothing": [],
        f"{keys[0]}X": [],
    }
    texts = list(expected)
    detections = collect_spans(
        personal_data.find_personal_data(make_documents_df(spark, [*enumerate(texts)]))
    )
    assert {
        texts[doc_id]: [texts[doc_id][start:end] for _, start, end in spans]
        for doc_id, spans in detections
    } == expected
    assert {span[0] for _, spans in detections for span in spans} == {"secret"}


def test_empty_input_returns_no_rows(no_documents):
    assert rows(personal_data.find_personal_data(no_documents)) == []
