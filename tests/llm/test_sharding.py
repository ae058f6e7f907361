"""Tests for the Feistel permutation and the shard assignment based on it."""

import zlib
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelworks.llm import queries, sharding
from tests.llm.support import make_documents_df, read_sample_rows, with_edge_case_rows
from tests.support import rows

pytestmark = pytest.mark.usefixtures("without_python")


def round_trip_permutation(ids_df: DataFrame, size: int) -> DataFrame:
    permutation = sharding.FeistelPermutation(size, seed=size)
    permuted_df = ids_df.select(
        lit(size), "id", permutation.forward(col("id")).alias("there")
    )
    return permuted_df.withColumn("back", permutation.inverse(col("there")))


def test_permutation_is_bijective_including_sizes_just_above_perfect_squares(spark):
    sizes = (1, 2, 5, 16, 1025, 10_001)
    actual = rows(
        reduce(
            DataFrame.union,
            (round_trip_permutation(spark.range(size), size) for size in sizes),
        )
    )
    assert all(original == restored for _, original, _, restored in actual)
    assert sorted((size, permuted) for size, _, permuted, _ in actual) == [
        row[:2] for row in actual
    ]
    assert (
        abs(np.corrcoef([row[1:3] for row in actual[-10_001:]], rowvar=False)[0, 1])
        < 0.05
    )


def test_permutation_scales_to_a_trillion_rows_without_lookup_table(spark):
    size = 10**12 + 1
    actual = rows(round_trip_permutation(spark.range(size - 100, size), size))
    assert all(
        0 <= permuted < size and restored == original
        for _, original, permuted, restored in actual
    )


def test_sample_shards_are_balanced_with_contiguous_slots(spark, sample):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    }
    manifest_df = queries.shard_manifest(spark, sample)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert rows(manifest_df.drop("shard", "slot")) == expected
    assert rows(manifest_df, "slot", "shard") == [
        divmod(position, 16) for position in range(len(texts))
    ]
    row_number = sharding.row_number_at(col("shard"), col("slot"), len(texts))
    assert rows(manifest_df.select(row_number, "doc_id")) == [*enumerate(sorted(texts))]


def test_shard_assignment_of_edge_case_rows_is_independent_of_partitioning(spark):
    records = (
        with_edge_case_rows([f"text {index}" for index in range(40)])
        + [(3, "a tie")] * 20
    )
    documents_df = make_documents_df(spark, records).withColumn("shard", lit("old"))
    sharded_df = sharding.assign_shards(documents_df, shards=5)
    assert rows(sharded_df.drop("shard", "slot")) == rows(documents_df.drop("shard"))
    assert rows(sharded_df, "slot", "shard") == [
        divmod(position, 5) for position in range(len(records))
    ]
    assert rows(sharded_df) == rows(
        sharding.assign_shards(documents_df.repartition(7), shards=5)
    )
    assert rows(sharded_df) != rows(
        sharding.assign_shards(documents_df, shards=5, seed=1)
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(100), shards=3, key="id"),
        str(tmp_path / "shards"),
    )
    for shard, size in enumerate((34, 33, 33)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(size)]


def test_empty_input_returns_no_rows(no_documents):
    assert rows(sharding.assign_shards(no_documents)) == []
