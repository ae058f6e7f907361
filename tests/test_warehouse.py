"""Check atomic warehouse commits, snapshot isolation and job-scoped cleanup of scratch data."""

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull, lit

from reelworks import Warehouse, publishing
from reelworks.concurrency import run_concurrently
from reelworks.operators.constraints import ConstraintViolation
from reelworks.sources.scratch import materialise, new_scratch_path
from tests.support import rows, settings, count_shuffled_rows


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


def test_tables_and_notes_are_published_atomically_on_commit(spark, warehouse):
    with warehouse.update() as update:
        update.replace("a", spark.range(1))
        update.replace("b", spark.range(2))
        update.notes["cursor"] = 5
        assert list(warehouse.snapshot()) == []
    snapshot = warehouse.snapshot()
    assert (sorted(snapshot), snapshot.notes, snapshot.read("b").count()) == (
        ["a", "b"],
        {"cursor": 5},
        2,
    )


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    with warehouse.update() as update:
        update.replace("a", spark.range(1))
    with pytest.raises(PySparkException), warehouse.update() as update:
        update.replace("a", spark.range(5))
        update.replace(
            "b",
            spark.range(5).select(assert_true(col("id") < 4).cast("int").alias("id")),
        )
    assert (list(warehouse.snapshot()), rows(warehouse.read("a"))) == (["a"], [(0,)])


def test_reads_are_isolated_from_later_commits(spark, warehouse):
    snapshot_dfs = []
    for num_rows in range(1, 7):
        with warehouse.update() as update:
            update.replace("a", spark.range(num_rows))
        snapshot_dfs.append(warehouse.read("a"))
        assert warehouse.version() == num_rows
    assert [df.count() for df in snapshot_dfs] == [1, 2, 3, 4, 5, 6]
    assert warehouse.snapshot(2).read("a").count() == 2


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(
        RuntimeError, match="published"
    ), warehouse.update() as stale_update:
        stale_update.replace("a", spark.range(1))
        with warehouse.update() as concurrent_update:
            concurrent_update.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_create_preserves_existing_table_and_drop_removes_it(spark, warehouse):
    for num_rows in (1, 2):
        with warehouse.update() as update:
            update.create("a", spark.range(num_rows))
    assert (warehouse.read("a").count(), warehouse.version()) == (1, 1)
    with warehouse.update() as update:
        update.drop("a")
    with pytest.raises(LookupError):
        warehouse.read("a")


@pytest.mark.parametrize(
    "keys", ["(9), (1)", "(9), (9)", "(9), (NULL)"], ids=["stored", "repeated", "null"]
)
def test_append_casts_to_schema_and_rejects_batch_on_primary_key_violation(
    spark, warehouse, keys
):
    with warehouse.update() as update:
        update.declare("a", "id int, amount double", ["id"])
        assert rows(update.read("a")) == []
        update.append("a", spark.sql("SELECT 2.50 AS amount, 1L AS id"))
        with pytest.raises(ConstraintViolation) as exc_info:
            update.append(
                "a", spark.sql(f"SELECT id, 0 AS amount FROM VALUES {keys} AS t(id)")
            )
    assert exc_info.value.violations.count() == 1
    assert warehouse.read("a").dtypes == [("id", "int"), ("amount", "double")]
    assert rows(warehouse.read("a")) == [(1, 2.5)]


def test_upserts_and_deletes_match_dict_semantics(spark, warehouse):
    rng = random.Random(2)
    expected = {key: key for key in range(600)}
    with warehouse.update() as update:
        update.replace(
            "a", spark.range(0, 600, 1, 1).selectExpr("id", "id AS value"), ["id"]
        )
    dir_counts = set()
    for num_keys in (3, 3, 500, 3, 3):
        changes = {
            key: rng.choice([None, rng.randrange(10**9)])
            for key in [None, *rng.sample(range(700), num_keys)]
        }
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        changes_df = spark.createDataFrame(
            list(changes.items()), "id long, value long"
        ).coalesce(1)
        with warehouse.update() as update:
            update.upsert("a", changes_df, remove=isnull("value"))
        actual = rows(warehouse.read("a"))
        assert (dict(actual), len(actual)) == (expected, len(expected))
        dir_counts.add(len(update.folders()))
    assert dir_counts == {1, 2}, "changes should have been both kept aside and merged"


def test_deleted_key_can_be_appended_again(spark, warehouse):
    with warehouse.update() as update:
        update.replace("a", spark.range(4).withColumn("value", lit("old")), ["id"])
        update.delete("a", spark.sql("SELECT explode(array(1, 2, 2, 9)) AS id"))
        update.append("a", spark.sql("SELECT 2 AS id, 'new' AS value"))
    assert rows(warehouse.read("a")) == [(0, "old"), (2, "new"), (3, "old")]


def test_small_upsert_does_not_rewrite_table(spark, warehouse):
    with warehouse.update() as update:
        update.replace("a", spark.range(10_000), ["id"])
        dirs_before = update.folders()
        update.upsert("a", spark.range(1))
        assert dirs_before < update.folders()


def test_job_cleans_up_only_its_own_scratch_data(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    def write_scratch_data() -> Path:
        return get_data_dir(materialise(spark.range(3)))

    external_dir = write_scratch_data()
    with publishing(spark, None) as update:
        job_scratch_dirs = [
            write_scratch_data(),
            *run_concurrently(spark, write_scratch_data),
        ]
        published_dir = get_data_dir(update.replace("a", spark.range(3)))
    assert [
        path.exists() for path in (external_dir, published_dir, *job_scratch_dirs)
    ] == [True, True, False, False]


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "hdfs:///shared/")
    assert new_scratch_path(spark, "rows").startswith("hdfs:///shared/reelworks-rows-")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "rows")


@pytest.mark.parametrize(
    "earlier",
    [[], [1000], [1000, 1], [1, 1000]],
    ids=["empty", "first", "pending", "merge"],
)
def test_upsert_rejects_duplicate_keys_on_every_write_path(spark, warehouse, earlier):
    with warehouse.update() as update:
        update.declare("a", "id bigint", ["id"])
        for num_rows in earlier:
            update.upsert("a", spark.range(num_rows))
        with pytest.raises(ConstraintViolation, match="primary key of a"):
            update.upsert("a", spark.sql("SELECT explode(array(-1, -1)) AS id"))
    assert warehouse.read("a").count() == max(earlier, default=0)


def test_lookup_filters_at_scan_even_after_large_upsert(spark, warehouse):
    base_df = spark.range(100_000).selectExpr("id", "id % 1000 AS owner")
    with warehouse.update() as update:
        update.replace("a", base_df, ["id"])
        update.upsert(
            "a", base_df.where("id % 7 = 0").withColumn("owner", col("owner") + 1)
        )
    owners_df = materialise(spark.range(1, 1000, 400, 1).toDF("owner"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        matched_df = warehouse.snapshot().lookup("a", owners_df, ["owner"])
        assert len(matched_df.collect()) == sum(
            key % 1000 + (key % 7 == 0) in (1, 401, 801) for key in range(100_000)
        )
    assert 0 < count_shuffled_rows(matched_df) <= 100_000 // 7 + 1 + 300


def test_merged_files_have_non_overlapping_key_ranges(spark, warehouse, distributed):
    with warehouse.update() as update:
        update.declare("a", "id bigint", ["id"])
        for step in (3, 2, 5):
            update.upsert("a", spark.range(0, 3000, step))
    ranges = rows(
        warehouse.read("a")
        .groupBy("_metadata.file_path")
        .agg(F.min("id"), F.max("id"))
        .drop("file_path")
    )
    assert len(update.folders()) == 1 < len(ranges)
    assert all(
        prev_range[1] < next_range[0] for prev_range, next_range in pairwise(ranges)
    )


def test_repeated_appends_keep_directory_count_bounded(spark, warehouse):
    with warehouse.update() as update:
        for i in range(100):
            update.append("a", spark.range(i, i + (i % 10 > 0), 1, 1))
            assert len(update.folders()) < 10
    assert rows(warehouse.read("a")) == [(i,) for i in range(100) if i % 10]
