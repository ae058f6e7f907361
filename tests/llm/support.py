"""Helpers for building small corpora for the operator tests. All generated text is synthetic."""

import random
from collections.abc import Iterable
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelworks.sources.scratch import materialise

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row words label score count key id place spans copies kept removed number terms _slice".split()

EDGE_CASE_TEXTS = [None, "", " \n\t", "İ ẞ Ünï 中文 😀", "word"]


def make_df(spark: SparkSession, records: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the records, materialised in up to three files."""
    return materialise(spark.createDataFrame(records, schema).coalesce(3))


def make_documents_df(
    spark: SparkSession, records: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the records, with extra columns to expose name collisions."""
    df = make_df(spark, records, schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs from 0 and append edge-case texts, a row with a null ID and a duplicate of the first row."""
    return [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, "a row without any id"),
        (0, texts[0]),
    ]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 500) -> str:
    return " ".join(
        make_synthetic_word(rng.randrange(vocabulary)) for _ in range(num_words)
    )


def make_synthetic_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[index % 5]
        for index, digit in enumerate(str(word_id))
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
