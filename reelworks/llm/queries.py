"""Queries that run each corpus operator on a folder of ``<table>.parquet`` and summarize the result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from reelworks.llm import (
    chat,
    licenses,
    line_dedup,
    mixing,
    personal_data,
    sharding,
    simhash,
    toxicity,
)
from reelworks.llm.corpus import text_or_empty
from reelworks.llm.decontamination import find_contamination
from reelworks.llm.neighbour_graph import build_graph
from reelworks.llm.neighbours import find_nearest_neighbours

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic 25% holdout set used to evaluate toxicity scores."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def read_toxicity_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out(col("doc_id")))


def train_language_classifier(
    spark: SparkSession, documents: DataFrame, folder: str
) -> mixing.DomainClassifier:
    """Train a classifier with languages as domains, using the documents marked as high quality in ``labels``."""
    high_quality_ids = (
        read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    )
    languages = documents.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id", "semi"
    )
    return mixing.train_domain_classifier(documents, languages)


def _array_size(items: Column | str) -> Column:
    return size(items).cast("long")


def _sha256(parts: Column | str, separator: str = "") -> Column:
    return sha2(array_join(parts, separator), 256)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format flat transcripts, then count and hash the turns and loss-masked text parsed back from the output."""
    template = chat.DEFAULT_TEMPLATE
    text = col("text")
    formatted = chat.format_transcripts(turns, template)
    loss_text = array_join(template.read_masked(text, col("loss_mask")), "")
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return formatted.withColumns(
        {"turns": template.read_turns(text), "learned": loss_text}
    ).select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        _sha256(serialized_turns).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
        text.alias("formatted"),
        "loss_mask",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self-matches, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    neighbours = find_nearest_neighbours(
        build_graph(embeddings), embeddings.where(col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per PII format, a hash of those spans, and all spans as "kind:start:end"."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    ).select(
        "document.doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in personal_data.PII_FORMATS
        ),
        _sha256(serialize_spans(filter_spans(*personal_data.PII_FORMATS)), ",").alias(
            "base_sha256"
        ),
        array_join(serialize_spans("spans"), ",").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a count and hash of matched items, and a contamination flag."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "document.doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _sha256(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across 16 shards balanced by row count."""
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return sharding.assign_shards(entries).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest document id in its connected component."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    ).select(
        "document.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate for a 50% token budget, upweighting small languages and sources."""
    documents = read_table(spark, folder, "documents")
    rates = mixing.fit_sampling_rates(
        documents, train_language_classifier(spark, documents, folder)
    )
    return rates.select(
        "document.doc_id", "source", "tokens", "posteriors", "rate", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and evidence, training only on labels outside the holdout set."""
    scores = toxicity.score_toxicity(
        read_table(spark, folder, "documents"),
        read_toxicity_training_labels(spark, folder),
    )
    return scores.select(
        "document.doc_id",
        is_held_out(col("document.doc_id")).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "terms",
        "evidence",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions and labels of fixed license phrases in each document, plus all rule-based labels."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "document.doc_id",
        "n_words",
        _array_size("phrases").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "detections",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines within two edits or one word of an earlier line, and report the line retained for each."""
    deduplicated = line_dedup.drop_duplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", _array_size("removed_lines"))
