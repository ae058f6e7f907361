"""Corpus-wide line deduplication: exact duplicates, and near duplicates within a few edits or one word.

This is a segment-partition join (Li, Deng, Wang and Feng, 2011) in DataFrame code. Each line is indexed
by ``max_edits`` + 1 segments, so a near duplicate must contain one of them unchanged at a nearby offset.
Lines are shuffled as hashes, and text is fetched only for lines that share a segment.
Changing a word can take any number of character edits, so those lines are matched on their unchanged half.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelworks.llm.corpus import (
    broadcast_if_small,
    join_documents,
    select_keyed_texts,
    stored,
)
from reelworks.llm.edit_distance import banded_edit_distance
from reelworks.llm.expressions import highest_bit, let, power_of_two
from reelworks.operators.graph import connected_components

LINES_PER_TILE = 1000


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = 2, shortest: int = 12, min_words: int = 10
) -> DataFrame:
    """Return the position (``place``) of each duplicate line and of the earlier line ``kept`` in its stead.

    A position is a ``document`` key and a zero-based ``line`` number. Lines of at least ``shortest`` code
    points match within ``max_edits`` edits. Shorter lines must match exactly, since "1 + 2" is not a duplicate
    of "3 + 4". Unless ``max_edits`` is 0, lines that also have at least ``min_words`` words match when
    one word of any length is substituted, inserted or deleted. Words are delimited by ASCII whitespace.
    Each connected component of matches is a duplicate cluster, which keeps its first line ordered by
    ``doc_id`` (nulls first) and line number. Blank lines are ignored.
    """
    if not 0 <= max_edits < shortest:
        raise ValueError(
            "max_edits must be at least 0, and below the length of the shortest line that may be edited"
        )
    lines = _explode_lines(documents)
    text = col("text")
    probe_keys = when(F.length(text) >= shortest, _probe_keys(text, max_edits))
    half_hashes = when(
        (F.length(text) >= shortest) & lit(max_edits > 0),
        _half_line_hashes(text, min_words),
    )
    # Two 64-bit hashes make collisions negligible at any corpus size.
    digest = xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low")
    occurrences = stored(
        lines.select(
            "place", *digest, probe_keys.alias("keys"), half_hashes.alias("halves")
        )
    )
    key_aggs = (first(name).alias(name) for name in ("keys", "halves"))
    distinct = stored(
        occurrences.groupBy("high", "low")
        .agg(F.min("place").alias("place"), count("*").alias("copies"), *key_aggs)
        .withColumn("id", monotonically_increasing_id())
    )

    edges = (
        _find_similar_pairs(lines, distinct, max_edits)
        .select("a", "b")
        .union(_find_word_edit_edges(lines, distinct))
    )
    components = connected_components(edges).selectExpr("node AS id", "component")
    clustered = stored(
        distinct.join(broadcast_if_small(stored(components)), "id").drop(
            "keys", "halves"
        )
    )
    canonical = stored(clustered.groupBy("component").agg(F.min("place").alias("kept")))
    near_duplicates = clustered.join(canonical, "component").select(
        "high", "low", "kept"
    )
    exact_duplicates = distinct.where("copies > 1").selectExpr(
        "high", "low", "place AS kept"
    )
    clusters = stored(
        near_duplicates.union(exact_duplicates)
        .groupBy("high", "low")
        .agg(F.min("kept").alias("kept"))
    )
    return (
        occurrences.join(broadcast_if_small(clusters), ["high", "low"])
        .where("place != kept")
        .select("place", "kept")
    )


def drop_duplicate_lines(documents: DataFrame, **options) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text`` and list them in ``removed_lines``.

    Each entry has the ``line`` number, and the ``kept_doc_id`` and ``kept_line`` that identify its cluster.
    No rows are dropped, even if all their lines are removed, and null and empty texts are unchanged.
    Duplicate rows count as one document and keep the same lines. An existing ``removed_lines`` column is
    replaced and all other columns are preserved. Empty input gives empty output.
    """
    entry = expr(
        "struct(place.line, kept.document.doc_id AS kept_doc_id, kept.line AS kept_line)"
    )
    duplicates = find_duplicate_lines(documents, **options)
    removals = duplicates.groupBy("place.document").agg(
        sort_array(collect_set(entry)).alias("removed")
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), col("removed.line")
        )
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = when(isnull("removed"), col("row.text")).otherwise(
        let(split("row.text", "\n"), join_remaining_lines)
    )
    return (
        join_documents(documents.drop("removed_lines"), stored(removals), "left")
        .withColumn("row", col("row").withField("text", text))
        .select("row.*", coalesce("removed", array()).alias("removed_lines"))
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    lines = select_keyed_texts(documents).select(
        "document", posexplode(split("text", "\n")).alias("line", "text")
    )
    return lines.where(col("text").rlike(r"\S")).select(
        struct("document", "line").alias("place"), "text"
    )


def _length_bucket(length: Column) -> Column:
    """Round a length down to its four most significant bits. Lines in a bucket share segment boundaries."""
    return (
        length - length % power_of_two(greatest(highest_bit(length) - 3, lit(0)))
    ).cast("int")


def _probe_keys(text: Column, max_edits: int) -> Column:
    """Hash the substrings that could be a segment of a near duplicate of equal or shorter length.

    The first ``max_edits`` + 1 keys are the line's own segments. Some segment i is unchanged, with at
    most i edits before it and ``max_edits`` - i after it. Each segment is therefore anchored to the nearer
    end of the line, and probed only that many characters to either side.
    """
    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    shifted = [
        (segment, shift)
        for segment, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
        if shift
    ]

    def build_keys(length: Column) -> Column:
        def build_bucket_keys(bucket: Column) -> Column:
            width = (bucket / (max_edits + 1)).cast("int")

            def hash_segment(segment: int, shift: int) -> Column:
                start = (
                    segment * width
                    if 2 * segment <= max_edits
                    else length - (max_edits + 1 - segment) * width
                )
                return xxhash64(
                    bucket, lit(segment), text.substr(start + shift + 1, width)
                )

            return array(
                *(hash_segment(segment, 0) for segment in range(max_edits + 1)),
                *(hash_segment(*probe) for probe in shifted)
            )

        buckets = array_distinct(
            array(*(_length_bucket(length - delta) for delta in range(max_edits + 1)))
        )
        return flatten(transform(buckets, build_bucket_keys))

    return let(F.length(text), build_keys)


def _find_similar_pairs(
    lines: DataFrame, distinct: DataFrame, max_edits: int
) -> DataFrame:
    """Return the id pairs (``a``, ``b``) of distinct lines with an edit distance of at most ``max_edits``."""
    entries = distinct.select("id", posexplode("keys").alias("number", "key"))
    entries = entries.select(
        "id", "key", (col("number") <= max_edits).alias("is_segment")
    )
    key_usage = entries.groupBy("key").agg(
        ((count("*") > 1) & F.max("is_segment")).alias("is_shared")
    )
    shared_entries = stored(
        entries.join(
            broadcast_if_small(stored(key_usage.where("is_shared").select("key"))),
            "key",
            "semi",
        )
    )
    texts = _lookup_line_texts(shared_entries, lines, distinct)

    candidates = stored(
        _find_candidate_pairs(
            stored(shared_entries.join(_compute_sketches(texts), "id")), max_edits
        )
    )
    pairs = candidates.join(texts.toDF("a", "left"), "a").join(
        texts.toDF("b", "right"), "b"
    )
    distances = pairs.select(
        "a",
        "b",
        banded_edit_distance(col("left"), col("right"), max_edits).alias("edits"),
    )
    return stored(distances).where(col("edits") <= max_edits)


def _lookup_line_texts(
    entries: DataFrame, lines: DataFrame, distinct: DataFrame
) -> DataFrame:
    """Return the ``id`` and ``text`` of the distinct lines referenced by ``entries``."""
    ids = broadcast_if_small(stored(entries.select("id").distinct()))
    positions = broadcast_if_small(
        stored(distinct.join(ids, "id", "semi").select("id", "place"))
    )
    return stored(lines.join(positions, "place").select("id", "text").distinct())


def _compute_sketches(texts: DataFrame) -> DataFrame:
    """Compute each line's ``length`` and parity bitmaps of its hashed ``letters`` and ``bigrams``.

    One edit flips at most 2 bits of ``letters`` and 4 bits of ``bigrams``.
    """
    characters = texts.select("id", split("text", "").alias("all"))
    characters = characters.select("*", posexplode_outer("all").alias("at", "letter"))
    return characters.groupBy("id").agg(
        count("*").alias("length"),
        bit_xor(power_of_two(F.hash("letter"))).alias("letters"),
        bit_xor(power_of_two(F.hash("letter", get("all", col("at") + 1)))).alias(
            "bigrams"
        ),
    )


def _find_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Probe the segment index by key and length, salting long posting lists into tiles to limit skew.

    Many lines can share a third of their text. The sketches filter out almost all such pairs inside
    the join, and never reject a pair within ``max_edits``.
    """
    segments = entries.where("is_segment")
    tile_counts = stored(
        segments.groupBy("key", "length").agg(
            ceil(count("*") / LINES_PER_TILE).alias("tiles")
        )
    )
    line = struct("length", "id", "letters", "bigrams")
    tile = pmod(xxhash64("id"), "tiles").alias("tile")
    index = segments.join(tile_counts, ["key", "length"]).select(
        "key", "length", tile, line.alias("a")
    )
    lengths = explode(sequence(col("length") - max_edits, "length"))
    probes = entries.select("key", line.alias("b"), lengths.alias("length")).join(
        tile_counts, ["key", "length"]
    )
    probes = probes.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))

    def hamming_distance(sketch: str) -> Column:
        return bit_count(col("a")[sketch].bitwiseXOR(col("b")[sketch]))

    is_candidate = (hamming_distance("bigrams") <= 4 * max_edits) & (
        hamming_distance("letters") <= 2 * max_edits
    )
    pairs = (
        probes.join(index, ["key", "length", "tile"]).where(is_candidate).where("a < b")
    )
    return pairs.selectExpr("a.id AS a", "b.id AS b").distinct()


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _half_line_hashes(text: Column, min_words: int) -> Column:
    """Hash the first and last half of the words, using the half widths of this line and of one a word shorter."""

    def build_keys(words: Column) -> Column:
        def hash_halves(width: Column) -> Column:
            starts = (lit(1), size(words) - width + 1)
            return array(
                *(
                    xxhash64(lit(side), F.slice(words, start, width))
                    for side, start in enumerate(starts)
                )
            )

        widths = array_distinct(
            array(*(shiftright(size(words) - delta, 1) for delta in (0, 1)))
        )
        return when(size(words) >= min_words, flatten(transform(widths, hash_halves)))

    return let(_split_words(text), build_keys)


def _find_word_edit_edges(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct lines differing by one word.

    Lines that share a gap key each link to the group's smallest id, which avoids an all-pairs join on large groups.
    """
    half_hashes = distinct.select("id", explode("halves").alias("key"))
    shared_keys = stored(
        half_hashes.groupBy("key").count().where("count > 1").select("key")
    )
    gap_keys = stored(
        _compute_gap_keys(
            _lookup_line_texts(
                half_hashes.join(broadcast_if_small(shared_keys), "key", "semi"),
                lines,
                distinct,
            )
        )
    )
    groups = gap_keys.groupBy("high", "low").agg(
        F.min("id").alias("a"), count("*").alias("size")
    )
    matches = gap_keys.join(
        broadcast_if_small(stored(groups.where("size > 1"))), ["high", "low"]
    )
    return stored(matches.where("a != id").selectExpr("a", "id AS b").distinct())


def _compute_gap_keys(texts: DataFrame) -> DataFrame:
    """Hash the words before and after each zero- or one-word gap in a line into a (``high``, ``low``) key.

    Prefix words are hashed with their offset from the start, and suffix words with their offset from
    the end. A cumulative XOR of these hashes then gives all of a line's keys in one pass.
    """
    # Append an empty word to represent the gap after the last word.
    padded = texts.select(
        "id", array_append(_split_words(col("text")), "").alias("words")
    )
    words = padded.select(
        "id", size("words").alias("size"), posexplode("words").alias("at", "word")
    )
    line_window = Window.partitionBy("id").orderBy("at")
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_gaps(seed: int, name: str) -> list[Column]:
        left, right = (
            xxhash64(lit(seed), offset, "word")
            for offset in (col("at"), col("at") - col("size"))
        )
        prefix_hash = bit_xor(left).over(running_window).bitwiseXOR(left)
        suffix_hash = (
            bit_xor(right)
            .over(full_window)
            .bitwiseXOR(bit_xor(right).over(running_window))
        )
        return [
            xxhash64(prefix_hash, suffix).alias(name)
            for suffix in (suffix_hash, suffix_hash.bitwiseXOR(right))
        ]

    gap_keys = array(
        *(struct(*key) for key in zip(hash_gaps(0, "high"), hash_gaps(1, "low")))
    )
    return words.select("id", gap_keys.alias("gaps")).select("id", inline("gaps"))
