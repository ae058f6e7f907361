"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing ``documents``, ``labels``
and ``benchmark``, and processes the full output of the previous stage. Edge cases follow each operator's
documented behaviour: null texts are treated as empty, so they are deduplicated to one row, as are repeated rows.
Extra columns pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelworks import build_session
from reelworks.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from reelworks.sources.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours."""
    return toxicity.drop_toxic(
        docs,
        queries.read_toxicity_training_labels(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens without replacement, weighting languages and sources by the square root of their size."""
    return mixing.sample_mixture(
        docs, queries.train_language_classifier(spark, docs, sf_dir)
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, and sort by those columns."""
    return sharding.sort_by_shard_and_slot(sharding.assign_shards(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "source",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the shards")
    options = parser.parse_args()
    sharding.write_shards(run(build_session(), options.source), options.target)
