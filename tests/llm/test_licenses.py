"""Tests for license detection rules, keyword prefiltering and overlap resolution."""

import re

from hypothesis import Phase, given, settings, strategies

from reelworks.llm import licenses, queries
from reelworks.llm.license_rules import RULES, LicenseRule
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, rows

LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License, version 3.": ["lgpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "General Public License as published by the Free Software Foundation; either version 2\n * of the License, "
    "or (at your option) any later version": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Copyright (c) 2004. All Rights Reserved. Dual licensed: BSD 3-Clause": [
        "copyright",
        "reserved",
        "bsd-3-clause",
    ],
    "Tous droits réservés": ["reserved"],
    "This is not licensed under the GNU General Public License.": [],
    "Kaffee mit Milch, general remarks, a recommit license": [],
}


def test_notices_get_most_specific_labels(spark):
    result_df = licenses.scan_licenses(
        make_documents_df(spark, [*enumerate(LICENSE_NOTICES)])
    )
    assert rows(result_df, "document.doc_id", "detections.label") == [
        *enumerate(LICENSE_NOTICES.values())
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_keyword_prefilter_has_no_false_negatives():
    assert len({rule.pattern for rule in RULES}) > 250
    for rule in RULES:

        @settings(
            max_examples=8,
            database=None,
            deadline=None,
            derandomize=True,
            phases=[Phase.generate],
        )
        @given(
            strategies.from_regex(rule.pattern, fullmatch=True),
            strategies.just(rule.keyword),
        )
        def assert_contains_keyword(text, keyword):
            assert keyword in text.split()
            assert text == " ".join(ascii_lower(text).split())

        assert_contains_keyword()


def test_resolves_overlaps_by_priority_containment_and_order(spark):
    rules = [
        LicenseRule("inner", "b", "b", 1, 0.1),
        LicenseRule("outer", "b", "a b c", 1, 0.2),
        LicenseRule("later twin", "b", "a b c", 1, 0.3),
        LicenseRule("partly over", "d", "c d", 1, 0.4),
        LicenseRule("strong", "e", "d e", 2, 0.6),
    ]
    result_df = licenses.scan_licenses(
        make_documents_df(spark, [*enumerate(["b", "a b c d", "a b c d e"])]),
        rules,
        phrases=[],
    )
    expected = [
        (0, ["inner"], 0.1),
        (1, ["outer", "partly over"], 0.4),
        (2, ["outer", "strong"], 0.6),
    ]
    assert rows(result_df, "document.doc_id", "labels", "score") == expected


def test_sample_phrases_match_brute_force(spark, sample):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 3)
        )
        labels_by_position = {
            start: phrases[ngram] for start, ngram in ngrams if ngram in phrases
        }
        first = min(labels_by_position, default=None)
        last = max(labels_by_position, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_position),
                first,
                last,
                ",".join(sorted(set(labels_by_position.values()))),
            )
        )
    actual = rows(queries.license_labels(spark, sample).drop("detections"))
    assert [row[:6] for row in actual] == sorted(expected)
    assert all(
        {*row[5].split(",")} <= {"", *row[6].split(",")} and 0 <= row[7] <= 1
        for row in actual
    )


def test_handles_edge_case_and_very_long_texts(spark):
    records = with_edge_case_rows(["CC BY-NC " * 30_000 + "all rights reserved"])
    result_df = licenses.scan_licenses(make_documents_df(spark, records))
    result_df = result_df.selectExpr("n_words", "size(phrases)", "labels", "score")
    expected_long_row = (90_003, 30_001, ["cc-by", "cc-by-nc", "reserved"], 0.9)
    assert (
        rows(result_df)
        == [(num_words, 0, [], 0.0) for num_words in (0, 0, 0, 1, 5, 5)]
        + [expected_long_row] * 2
    )


def test_empty_input_returns_no_rows(no_documents):
    assert rows(licenses.scan_licenses(no_documents)) == []
