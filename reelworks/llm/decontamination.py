"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, all of which a matching document must
contain. The prefix filter therefore needs only one shingle per window: the rarest in the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from reelworks.llm.corpus import (
    broadcast_if_small,
    is_broadcastable,
    select_keyed_texts,
    stored,
    text_or_empty,
    exclude_documents,
)
from reelworks.llm.expressions import alphanumeric_words
from reelworks.operators.joins import apply_bloom_filter
from reelworks.operators.ranking import first_per_group

SHINGLE_WORDS = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``n_words``, ``hit_words``, ``item_ids`` and a ``contaminated`` flag for each ``document``.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the
    whole item if it is shorter. ``hit_words`` lists the word positions covered by a matching window.
    A document is contaminated if it has hits and they make up at least ``min_percent`` of its words.

    Null texts are treated as empty, and items without words produce no windows. A null ``item_id`` is
    omitted from ``item_ids``, but its windows still match. Items and documents are deduplicated, and
    other columns are ignored. If the benchmark is empty, no document is flagged.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    texts = select_keyed_texts(documents)
    item_windows = stored(_build_item_windows(benchmark, window_words))
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
    )
    windows = windows.withColumn("width", least(size("words"), lit(SHINGLE_WORDS)))
    window_shingles = stored(_explode_shingles(windows).drop("words"))

    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    ) or [SHINGLE_WORDS]
    corpus_words = texts.select("document", _tokenize_text().alias("words"))
    corpus_shingles = _explode_shingles(
        corpus_words.withColumn("width", explode(lit(widths)))
    )

    candidates = _find_candidate_matches(
        texts,
        corpus_shingles,
        _select_rarest_shingles(window_shingles, corpus_shingles),
    )
    is_match = array_join(
        F.slice("words", col("start") + 1, col("length")), " "
    ) == col("window")
    verified = candidates.select(
        "document",
        "n_words",
        when(is_match, col("window")).alias("window"),
        when(is_match, sequence("start", col("start") + col("length") - 1)).alias(
            "places"
        ),
    )
    hit_count = size("hit_words").cast("long")
    is_contaminated = (hit_count > 0) & (
        100 * hit_count >= min_percent * col("n_words")
    )
    return _aggregate_by_document(verified, item_windows).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, **options).where("contaminated"),
    )


def _tokenize_text() -> Column:
    return alphanumeric_words(text_or_empty())


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize_text().alias("words")).where(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", col("start"), window_words), " ")
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into a hashed ``shingle`` of size ``width`` per ``position``. Every row emits position 0."""
    width = col("width")
    position = col("position")
    positions = sequence(lit(0), greatest(size("words") - width, lit(0)))
    tokens = [
        when(width > index, get("words", position + index))
        for index in range(SHINGLE_WORDS)
    ]
    exploded = df.withColumn("n_words", size("words").cast("long")).withColumn(
        "position", explode(positions)
    )
    return exploded.withColumn("shingle", xxhash64(width, *tokens))


def _select_rarest_shingles(
    window_shingles: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Return each ``window`` with its ``length``, its rarest shingle as ``prefix``, and that shingle's ``offset``."""
    shingle_keys = stored(window_shingles.select("shingle").distinct())
    occurrences = corpus_shingles.select("shingle")
    occurrences = (
        occurrences.join(broadcast(shingle_keys), "shingle")
        if is_broadcastable(shingle_keys)
        else apply_bloom_filter(occurrences, shingle_keys)
    )
    shingle_counts = window_shingles.join(
        stored(occurrences.groupBy("shingle").count()), "shingle", "left"
    )
    rarest = first_per_group(
        shingle_counts, ["window"], [asc_nulls_first("count"), "position"]
    )
    return stored(
        rarest.selectExpr(
            "window",
            "int(n_words) AS length",
            "shingle AS prefix",
            "position AS offset",
        )
    )


def _find_candidate_matches(
    texts: DataFrame, corpus_shingles: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return each candidate ``window`` and ``start`` with the document's ``words``, and at least one row per document.

    Falls back to a shuffle join when the prefixes are too large to broadcast. Only shingles that pass
    a Bloom filter are shuffled; ``words`` is dropped first and recomputed from the texts afterwards.
    """
    start = col("position") - col("offset")
    join_condition = (
        (col("shingle") == col("prefix"))
        & (start >= 0)
        & (start + col("length") <= col("n_words"))
    )
    if is_broadcastable(prefixes):
        joined = corpus_shingles.join(broadcast(prefixes), join_condition, "left")
        return joined.where(isnotnull("window") | (col("position") == 0)).withColumn(
            "start", start
        )
    candidates = stored(
        apply_bloom_filter(
            corpus_shingles.drop("words"), prefixes.select("prefix").toDF("shingle")
        )
        .join(prefixes, join_condition)
        .groupBy("document")
        .agg(
            collect_set(struct(start.alias("start"), "length", "window")).alias(
                "places"
            )
        )
    )
    tokenized = texts.join(
        broadcast_if_small(candidates), "document", "left"
    ).withColumn("words", _tokenize_text())
    return tokenized.select(
        "document",
        size("words").cast("long").alias("n_words"),
        "words",
        inline_outer("places"),
    )


def _aggregate_by_document(verified: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect hit positions and item IDs per document, looking up items only once per (document, window) pair."""

    def collect_array_union(column_name: str) -> Column:
        return array_distinct(flatten(collect_list(column_name)))

    hits_by_window = verified.groupBy("document", "n_words", "window").agg(
        collect_array_union("places").alias("places")
    )
    items_by_window = stored(
        item_windows.groupBy("window").agg(collect_list("item_id").alias("items"))
    )
    return (
        stored(hits_by_window)
        .join(broadcast_if_small(items_by_window), "window", "left")
        .groupBy("document", "n_words")
        .agg(
            sort_array(collect_array_union("places")).alias("hit_words"),
            sort_array(collect_array_union("items")).alias("item_ids"),
        )
    )
