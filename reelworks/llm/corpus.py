"""Shared helpers for corpus operators: document keys, materialisation and joining results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from reelworks.operators.sizing import estimated_bytes
from reelworks.sources.scratch import materialise

MAX_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 24
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return the composite document key: ``doc_id`` and a hash of the text.

    Rows that match on both are treated as one document and get the same results. Rows with a null or
    duplicate id remain distinct as long as their texts differ.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the ``document`` key, ``text`` and ``extra_cols`` to avoid name collisions with internal columns."""
    return documents.select(
        document_key().alias("document"), text_or_empty().alias("text"), *extra_cols
    )


def document_key_ddl(keyed_df: DataFrame) -> str:
    """Return the DDL definition of the ``document`` column."""
    return f"document {keyed_df.schema['document'].dataType.simpleString()}"


def stored(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether a materialised DataFrame's uncompressed size is within ``MAX_BROADCAST_BYTES``."""
    if estimated_bytes(rows) > MAX_BROADCAST_BYTES:
        return False
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def can_broadcast_id_pairs(count: int) -> bool:
    """Check whether ``count`` rows of two longs fit within ``MAX_BROADCAST_BYTES``."""
    return count * (16 + _ROW_OVERHEAD_BYTES) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if it is small enough; otherwise leave it to a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def join_documents(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialised ``results`` on the ``document`` key, nesting the input columns in a ``row`` struct."""
    nested_df = documents.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    return nested_df.join(broadcast_if_small(results), "document", how)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``rejected`` on the ``document`` key, preserving all input columns."""
    return join_documents(
        documents, stored(rejected.select("document").distinct()), "anti"
    ).select("row.*")


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, pre-filtering to about twice that many for a cheap sort."""
    key_hash = pmod(xxhash64(key), lit(1 << 40))
    fraction = min(1.0, (2 * size + 100) / max(rows.count(), 1))
    return (
        rows.where(key_hash < fraction * (1 << 40)).orderBy(key_hash, key).limit(size)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return ``document``, ``text`` and ``label`` for a sample of at most ``max_examples`` labelled ids.

    Labels with a null id or value are ignored. If an id has several labels, the maximum is used.
    """
    valid_df = labels.select("doc_id", col(label).alias("label")).dropna()
    sample = stored(
        bounded_sample(
            valid_df.groupBy("doc_id").agg(F.max("label").alias("label")),
            "doc_id",
            max_examples,
        )
    )
    return (
        select_keyed_texts(documents)
        .join(broadcast(sample), col("document.doc_id") == col("doc_id"))
        .drop("doc_id")
    )
