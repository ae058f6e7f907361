"""PII detection: regex matches provide seeds, and their context patterns are used to discover other identifiers.

Uses only the DataFrame API. The texts are scanned once, and only the extracted mentions are shuffled.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnull,
    length,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelworks.llm.corpus import join_documents, select_keyed_texts, stored
from reelworks.llm.expressions import let, running_sums
from reelworks.operators.ranking import first_per_group

_ALNUM = ascii_letters + digits


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


class PiiFormat(NamedTuple):
    """A regex ``pattern`` whose matches must pass ``is_valid``. Texts without the ``hint`` substring are skipped."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]

    def describes(self, value: Column) -> Column:
        return value.rlike(f"^{self.pattern}$") & self.is_valid(value)


# Possessive quantifiers and lookbehinds don't affect matches; they avoid quadratic time and stack overflow on long runs.
PII_FORMATS = {
    "email": PiiFormat(
        "@",
        rf"(?:(?<![{_ALNUM}._%+-])|\G)[{_ALNUM}._%+-]++@[{_ALNUM}-]++(?:\.[{_ALNUM}-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiFormat(".", r"(?<!\d)\d++\.\d++\.\d++\.\d++", _is_valid_ipv4),
    "card": PiiFormat("", r"\d(?:[ -]?\d){12,}+", _is_valid_card_number),
    "phone": PiiFormat(
        "+",
        r"\+\d[ ().\d-]+\d",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Seed patterns for the "secret" kind: well-known access key prefixes, and keywords that precede a credential.
_SECRET_FORMAT = (
    r"(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_\w{36}|xox[abp]-[\w-]{10,}|sk-[\w-]{20,})"
)
_ASSIGNMENT = r"""[=:] ?["']?"""
_SECRET_KEYWORD_PREFIX = (
    rf"""(?i:password|passwd|secret|token|api[ _-]?key)["']? ?{_ASSIGNMENT}"""
)

# A candidate identifier is a token that contains a digit or "@", starts like an access key or follows a secret keyword,
# plus any trailing digit groups. The cheap assignment lookbehind lets most tokens skip the costly keyword lookbehind.
_TOKEN = f"[{_ALNUM}_.%+@/-]"
_CANDIDATE = (
    rf"(?<!{_TOKEN})(?=[{ascii_letters}_.%+/-]*+[{digits}@]|{_SECRET_FORMAT}|(?<={_ASSIGNMENT})(?<={_SECRET_KEYWORD_PREFIX}))"
    rf"{_TOKEN}*[{_ALNUM}]"
    r"(?:(?<=\d)[ ()]{1,2}\d++(?:-\d++)*+)*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 80


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_support: int = 3,
    min_confidence: float = 0.7,
    max_passes: int = 5,
) -> DataFrame:
    """Return each row's ``document`` key and PII ``spans``: ``kind``, ``start``, exclusive ``end`` and ``confidence``.

    Offsets are in code points. Valid leftmost matches of ``PII_FORMATS`` come first, in format order.
    They are followed by mentions of secrets, of the given ``seeds`` (``value``, ``kind``) and of values
    that ``propagate_seed_labels`` infers from all of these, sorted by kind and start. Inferred kinds
    have the suffix "_like".

    Null and empty texts have no spans. Duplicate rows are preserved but add no evidence, since patterns
    are scored on distinct values. Other columns are ignored, and empty input returns an empty result.
    """
    text = col("text")
    prefiltered_text = when(
        text.rlike(f"[{digits}@]|{_SECRET_FORMAT}|{_SECRET_KEYWORD_PREFIX}"), text
    ).otherwise("")
    scanned = stored(
        select_keyed_texts(documents)
        .withColumn("text", prefiltered_text)
        .select(
            "document",
            _find_format_spans(text).alias("spans"),
            _extract_mentions(text).alias("mentions"),
        )
        .withColumn("row", monotonically_increasing_id())
    )
    mentions = scanned.select("row", inline("mentions"))
    all_seeds = mentions.select("value", col("seed_kind").alias("kind"))
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("value", "kind"))
    edges = mentions.select("value", explode("patterns").alias("pattern"))
    labelled_values = propagate_seed_labels(
        edges, all_seeds, min_support, min_confidence, max_passes
    )

    kind = when(col("is_seed"), col("kind")).otherwise(concat("kind", lit("_like")))
    extra_spans = (
        mentions.where(isnull("seed_kind") | ~col("seed_kind").isin(*PII_FORMATS))
        .join(labelled_values, "value")
        .groupBy("row")
        .agg(
            sort_array(
                collect_list(struct(kind.alias("kind"), "start", "end", "confidence"))
            ).alias("added")
        )
    )
    spans = concat("spans", coalesce("added", array()))
    return scanned.join(stored(extra_spans), "row", "left").select(
        "document", spans.alias("spans")
    )


def propagate_seed_labels(
    edges: DataFrame,
    seeds: DataFrame,
    min_support: int,
    min_confidence: float,
    max_passes: int,
) -> DataFrame:
    """Propagate seed labels over ``pattern``-``value`` edges; return ``value``, ``kind``, ``confidence``, ``is_seed``.

    A pattern's confidence for a kind is the summed confidence of its values of that kind, divided by
    (its total value count + 1). It is trusted if it reaches ``min_confidence`` with at least ``min_support``
    such values. A new value's confidence is the noisy-OR of its trusted patterns, and it is assigned its
    most likely kind, with ties broken by name. The two steps alternate until no value is added or
    ``max_passes`` is reached.
    """
    distinct_edges = stored(edges.distinct())
    pattern_sizes = stored(
        distinct_edges.groupBy("pattern")
        .agg(count("*").alias("size"))
        .where(col("size") > min_support)
    )
    graph = stored(distinct_edges.join(pattern_sizes, "pattern"))
    seeds = seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    labelled_values = seeds = stored(
        seeds.withColumns({"confidence": lit(1.0), "is_seed": lit(True)})
    )
    non_seed_edges = stored(graph.join(seeds, "value", "anti").drop("size"))

    inferred_count = 0
    for _ in range(max_passes):
        trusted_patterns = (
            graph.join(labelled_values, "value")
            .groupBy("pattern", "kind")
            .agg(
                (F.sum("confidence") / (F.max("size") + 1)).alias("confidence"),
                count("*").alias("support"),
            )
            .where(
                (col("confidence") >= min_confidence) & (col("support") >= min_support)
            )
        )
        noisy_or = F.round(1 - exp(F.sum(log1p(-col("confidence")))), 9).alias(
            "confidence"
        )
        candidates = (
            non_seed_edges.join(stored(trusted_patterns), "pattern")
            .groupBy("value", "kind")
            .agg(noisy_or)
        )
        inferred = stored(
            first_per_group(candidates, ["value"], [desc("confidence"), "kind"])
        )
        labelled_values = seeds.unionByName(inferred.withColumn("is_seed", lit(False)))
        previous_count = inferred_count
        inferred_count = inferred.count()
        if inferred_count == previous_count:
            break
    return labelled_values


def redact(documents: DataFrame, **options) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a ``[kind]`` placeholder.

    Overlapping spans are merged and use the first span's kind. Texts without spans, including nulls, are unchanged.
    """
    detections = stored(
        find_personal_data(documents, **options).where(size("spans") > 0).distinct()
    )
    text = when(isnull("spans"), col("row.text")).otherwise(
        _mask_spans(col("row.text"), col("spans"))
    )
    redacted = join_documents(documents, detections, "left").withColumn(
        "row", col("row").withField("text", text)
    )
    return redacted.select("row.*")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders using a sweep line over their boundaries, keeping the text outside all spans."""

    def to_boundary_events(span: Column) -> Column:
        def make_event(offset: Column, delta: int) -> Column:
            return struct(
                offset.alias("at"), lit(delta).alias("step"), span.kind.alias("kind")
            )

        return array(make_event(span.start, 1), make_event(span.end, -1))

    def sweep(events: Column) -> Column:
        def render_segment(depth: Column, index: Column) -> Column:
            event = events[index]
            next_offset = coalesce(get(events, index + 1).at, length(text))
            placeholder = when(
                (depth == 1) & (event.step == 1), concat(lit("["), event.kind, lit("]"))
            )
            return when(
                depth == 0, text.substr(event.at + 1, next_offset - event.at)
            ).otherwise(placeholder)

        return concat(
            F.left(text, events[0].at),
            array_join(transform(running_sums(events.step), render_segment), ""),
        )

    return let(sort_array(flatten(transform(spans, to_boundary_events))), sweep)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start``, ``end``, the gaps ``before`` and ``after``, and the ``previous`` match."""

    def locate_matches(parts: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            value = parts.found[index]
            before = parts.gaps[index].alias("before")
            after = parts.gaps[index + 1].alias("after")
            start = end - length(value)
            previous = get(parts.found, index - 1).alias("previous")
            return struct(
                value.alias("value"),
                start.alias("start"),
                end.alias("end"),
                before,
                after,
                previous,
            )

        lengths = transform(
            parts.found, lambda value, index: length(parts.gaps[index]) + length(value)
        )
        return transform(running_sums(lengths), build_match)

    def with_gaps(matches: Column) -> Column:
        return struct(
            matches.alias("found"),
            when(size(matches) > 0, split(text, pattern)).alias("gaps"),
        )

    return let(
        let(regexp_extract_all(text, lit(pattern), 0), with_gaps), locate_matches
    )


def _find_format_spans(text: Column) -> Column:
    def find_spans(kind: str, pii_format: PiiFormat) -> Column:
        def to_span(match: Column) -> Column:
            offsets = (match[name].alias(name) for name in ("start", "end"))
            return struct(
                lit(kind).alias("kind"), *offsets, lit(1.0).alias("confidence")
            )

        matches = _find_matches(
            when(text.contains(pii_format.hint), text).otherwise(""), pii_format.pattern
        )
        return transform(
            F.filter(matches, lambda match: pii_format.is_valid(match.value)), to_span
        )

    return concat(
        *(find_spans(kind, pii_format) for kind, pii_format in PII_FORMATS.items())
    )


def _extract_mentions(text: Column) -> Column:
    """Extract each candidate identifier's ``value``, offsets, context ``patterns`` and nullable ``seed_kind``."""

    def to_mention(match: Column) -> Column:
        value = match.value
        context_chars = lit(_CONTEXT_CHARS)
        before = lower(F.right(match.before, context_chars))
        after = lower(F.left(match.after, context_chars))
        left, right = (
            regexp_extract_all(side, lit(r"\p{L}+"), 0) for side in (before, after)
        )
        patterns = let(
            struct(reverse(left).alias("left"), right.alias("right")),
            _extract_context_patterns,
        )
        format_kinds = [
            when(pii_format.describes(value), kind)
            for kind, pii_format in PII_FORMATS.items()
        ]
        # Include the previous match, since a secret keyword can itself be a candidate, as in "secret: password=...".
        prefix = lower(
            F.right(concat_ws("", match.previous, match.before), context_chars)
        )
        secret_kind = when(
            value.rlike(f"^{_SECRET_FORMAT}$")
            | prefix.rlike(f"{_SECRET_KEYWORD_PREFIX}$"),
            "secret",
        )
        fields = (match[name].alias(name) for name in ("value", "start", "end"))
        return struct(
            *fields,
            patterns.alias("patterns"),
            coalesce(*format_kinds, secret_kind).alias("seed_kind"),
        )

    candidates = F.filter(
        _find_matches(text, _CANDIDATE),
        lambda match: length(match.value) >= _MIN_IDENTIFIER_LENGTH,
    )
    return transform(candidates, to_mention)


def _extract_context_patterns(context: Column) -> Column:
    """Build patterns like "call _", "please call _", "call _ today" and "_ today or", omitting any with missing words."""
    last, second_last, first, second = (
        get(context[side], index) for side in ("left", "right") for index in (0, 1)
    )
    slot = lit("_")
    phrases = [
        (last, slot),
        (second_last, last, slot),
        (last, slot, first),
        (slot, first, second),
    ]
    patterns = (
        reduce(lambda acc, word: concat(acc, lit(" "), word), phrase)
        for phrase in phrases
    )
    return array_compact(array(*patterns))
