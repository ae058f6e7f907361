"""Detect licenses and rights notices in text using prioritized regex rules."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    concat,
    lit,
    sort_array,
)

from reelworks.llm.batches import split_batches_by_text_size
from reelworks.llm.corpus import document_key_ddl, select_keyed_texts
from reelworks.llm.license_rules import PHRASES, RULES, LicenseRule
from reelworks.llm.terms import WORD_BYTES

_FINDINGS_DDL = "array<struct<start long, end long, label string, confidence double>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "confidence": pa.float64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Sequence[LicenseRule] = PHRASES,
) -> DataFrame:
    """Scan each document for licenses and rights notices.

    Returns the ``document`` key, ``n_words``, ``phrases``, ``detections``, sorted distinct ``labels``
    and ``score``, which is the highest confidence or 0 if there are no findings.

    Rules run on the full normalized text: its words joined by single spaces, with ASCII letters
    lowercased. A rule is evaluated only if the text contains its keyword. Each match has a ``label``,
    a ``confidence``, and zero-based word offsets ``start`` and ``end`` (exclusive). A detection is
    suppressed by an overlapping one of higher priority or an enclosing one of equal priority; ties
    on identical spans go to the earlier rule. Matches of ``phrases`` are never suppressed.

    Null texts are treated as empty. Duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output. No shuffle is required.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_index = _RuleIndex([*phrases, *rules])
        for batch in split_batches_by_text_size(batches):
            word_counts, phrase_findings, detections = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = text.translate(WORD_BYTES).split()
                matches = rule_index.find(words)
                word_counts.append(len(words))
                phrase_findings.append(
                    _to_findings(
                        [match for match in matches if match.order < len(phrases)]
                    )
                )
                detections.append(
                    _to_findings(
                        _resolve_overlaps(
                            [match for match in matches if match.order >= len(phrases)]
                        )
                    )
                )
            finding_arrays = [
                pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))
                for findings in (phrase_findings, detections)
            ]
            yield pa.record_batch(
                [batch["document"], word_counts, *finding_arrays],
                ["document", "n_words", "phrases", "detections"],
            )

    texts = select_keyed_texts(documents)
    scanned = texts.mapInArrow(
        scan_batches,
        f"{document_key_ddl(texts)}, n_words long, phrases {_FINDINGS_DDL}, detections {_FINDINGS_DDL}",
    )
    findings = concat("phrases", "detections")
    score = coalesce(array_max(findings.confidence), lit(0.0))
    return scanned.withColumns(
        {"labels": sort_array(array_distinct(findings.label)), "score": score}
    )


class _Match(NamedTuple):
    """A rule match. ``order`` is the rule's index in the rule list; ``start`` and ``end`` are word offsets."""

    order: int
    rule: LicenseRule
    start: int
    end: int

    def suppresses(self, overlapping: "_Match") -> bool:
        contains = self.start <= overlapping.start and overlapping.end <= self.end
        return contains or self.rule.priority > overlapping.rule.priority


class _RuleIndex:
    """Compiled rules indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._gated = defaultdict(list)
        for order, rule in enumerate(rules):
            self._gated[rule.keyword.encode()].append(
                (order, rule, re.compile(f" (?:{rule.pattern})(?= )".encode()))
            )
        self._keywords = frozenset(self._gated)

    def find(self, words: list[bytes]) -> list[_Match]:
        candidate_rules = [
            entry
            for keyword in self._keywords.intersection(words)
            for entry in self._gated[keyword]
        ]
        text = b" %s " % b" ".join(words) if candidate_rules else b""
        spans = [
            (order, rule, match.span())
            for order, rule, pattern in candidate_rules
            for match in pattern.finditer(text)
        ]
        space_offsets = (
            list(accumulate((len(word) + 1 for word in words), initial=0))
            if spans
            else []
        )
        return [
            _Match(
                order, rule, *(bisect_left(space_offsets, offset) for offset in span)
            )
            for order, rule, span in spans
        ]


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Greedily select matches by priority, length and rule order, skipping any suppressed by a selected match."""
    selected = []
    matches_by_position = defaultdict(list)
    for match in sorted(
        matches,
        key=lambda match: (-match.rule.priority, match.start - match.end, match.order),
    ):
        positions = range(match.start, match.end)
        if not any(
            other.suppresses(match)
            for position in positions
            for other in matches_by_position[position]
        ):
            selected.append(match)
            for position in positions:
                matches_by_position[position].append(match)
    return selected


def _to_findings(matches: list[_Match]) -> list[tuple]:
    return sorted(
        (start, end, rule.label, rule.confidence)
        for _, rule, start, end in matches
        if rule.label
    )
