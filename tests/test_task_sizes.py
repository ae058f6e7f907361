"""Check that larger inputs increase the task count while rows per task stay bounded."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, spark_partition_id

from reelworks import Tables, publishing
from reelworks.operators import joins, sizing, skew
from reelworks.operators.joins import prefilter_by_keys
from reelworks.plans import facts
from reelworks.plans.tiers_sql import LIFETIME_REVENUE
from reelworks.sources.scratch import materialise
from tests.support import get_physical_plan, rows, settings, table, write_tables

CUSTOMERS = 2500
RENTALS = 6000
FILMS = 50
ROWS_PER_TASK = 1000


@pytest.fixture(scope="module")
def chain(tmp_path_factory) -> str:
    """Write a skewed dataset with one rental per hour.

    One customer and one inventory item each have a third of the rentals, and one rental has a third of the payments.
    """
    start = datetime(2005, 1, 1)
    film_ids = range(1, FILMS + 1)
    rentals = [
        (
            n % CUSTOMERS + 1 if n % 3 else 1,
            1 if n % 3 == 1 else n % (FILMS + 3) + 1,
            start + timedelta(hours=n),
        )
        for n in range(RENTALS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        store_customer=[{}] * CUSTOMERS,
        film=table("title", *map(str, film_ids)),
        actor=table("first_name", *map(str, range(20))),
        film_actor=table(
            "actor_id film_id",
            *(((film + i) % 23 + 1, film) for film in film_ids for i in range(3)),
        ),
        film_category=table(
            "film_id category_id name",
            *((film, film % 5, film % 5) for film in film_ids),
        ),
        inventory=table("film_id", *film_ids),
        rental=table("customer_id inventory_id rental_date", *rentals),
        payment=table(
            "rental_id amount", *((n if n % 3 else 2, n % 7) for n in range(RENTALS))
        ),
    )


@pytest.fixture
def few_partitions(spark, monkeypatch):
    """Scale task size limits down to the test data, so the session's shuffle partition count is insufficient."""
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@contextmanager
def rows_per_task() -> Iterator[list[float]]:
    """Record the mean rows per task for each shuffle feeding a Parquet write inside the context."""
    original_write = DataFrameWriter.parquet
    mean_task_rows = []

    def iter_mean_task_rows(node, num_tasks: int | None = None) -> Iterator[float]:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            yield from iter_mean_task_rows(node.executedPlan())
        elif node_name == "AQEShuffleRead":
            yield from iter_mean_task_rows(node.child(), node.partitionSpecs().size())
        elif node_name.endswith("QueryStage"):
            yield from iter_mean_task_rows(node.plan(), num_tasks)
        else:
            if node_name == "Exchange":
                yield node.metrics().apply("shuffleRecordsWritten").value() / (
                    num_tasks or node.numPartitions()
                )
            for index in range(node.children().size()):
                yield from iter_mean_task_rows(node.children().apply(index))

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.collect()
        mean_task_rows.extend(
            iter_mean_task_rows(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        yield mean_task_rows


@pytest.mark.usefixtures("few_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sized_join_matches_builtin_join_on_skewed_null_and_duplicate_keys(spark, how):
    left_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 900 END AS key"
    )
    right_df = spark.range(0, 800, 1, 2).selectExpr(
        "int(nullif(id % 500, 0)) AS key", "id AS match"
    )
    joined_df = skew.sized_join(left_df, right_df, ["key"], how)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist()) <= ROWS_PER_TASK
    )


@pytest.mark.usefixtures("few_partitions")
def test_large_bucketed_tables_join_without_shuffle(spark, chain, tmp_path):
    spark.sql(f"CREATE DATABASE large_buckets LOCATION '{tmp_path}'")
    for table_name in ("rental", "payment"):
        Tables(spark, chain)[table_name].write.bucketBy(4, "rental_id").saveAsTable(
            f"large_buckets.{table_name}"
        )
    assert "Exchange" not in get_physical_plan(
        facts.get_rentals_with_payments(Tables(spark, database="large_buckets"))
    )


@pytest.mark.usefixtures("few_partitions")
def test_keys_over_task_row_limit_are_not_broadcast_even_under_byte_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        filtered_df = prefilter_by_keys(
            spark.range(50_000), spark.range(0, 50_000, 10), ["id"]
        )
        assert "_bits" in get_physical_plan(filtered_df)
        assert {key for (key,) in rows(filtered_df)} >= set(range(0, 50_000, 10))


@pytest.mark.usefixtures("few_partitions")
def test_pending_changes_are_applied_with_bounded_task_size_including_null_keys(
    spark, target, monkeypatch
):
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 4 * ROWS_PER_TASK)
    stock_df = spark.range(0, 6000, 1, 2).selectExpr(
        "nullif(id % 3, 0) AS shelf", "nullif(id div 3, 0) AS slot", "id"
    )
    with publishing(spark, target) as update:
        update.replace("stock", stock_df, ["shelf", "slot"])
        update.upsert(
            "stock",
            stock_df.where("id < 3000").withColumn("id", -col("id")),
            remove=col("id") % 2 == 0,
        )
    with rows_per_task() as mean_task_rows:
        actual_df = materialise(update.read("stock"))
    assert max(mean_task_rows) <= ROWS_PER_TASK
    assert len(mean_task_rows) == 2
    expected_df = stock_df.where("id >= 3000 OR id % 2 = 1").withColumn(
        "id", expr("if(id < 3000, -id, id)")
    )
    assert rows(actual_df) == rows(expected_df)
