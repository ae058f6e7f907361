"""Jobs that fan out rentals to many actors, votes or edges must not shuffle or hold all expanded rows at once."""

from collections import Counter
from collections.abc import Callable
from contextlib import closing
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from reelworks.models import tastes
from reelworks.operators import skew
from reelworks.operators.baskets import Baskets
from reelworks.operators.graph import Network
from reelworks.plans import corentals, habits
from reelworks.plans.corentals_sql import CORENTAL_RECOMMENDATIONS
from reelworks.plans.habits_sql import FAVOURITE_ACTORS
from tests.support import (
    assert_matches_sql,
    rows,
    settings,
    count_shuffled_rows,
    table,
    write_tables,
)

CUSTOMERS = 100
FILMS_EACH = 100
FILMS = 211
CAST = 40
ACTORS = 2000
RENTALS = CUSTOMERS * FILMS_EACH
APPEARANCES = RENTALS * CAST


@pytest.fixture(scope="module")
def large_casts(tmp_path_factory) -> str:
    """Each customer rents four films a day, all with large casts. The last few actor IDs have no actor row."""
    rentals = [
        (
            customer,
            customer * (i + 1) % FILMS + 1,
            datetime(2005, 1, 1) + timedelta(i // 4, customer),
        )
        for customer in range(1, CUSTOMERS + 1)
        for i in range(FILMS_EACH)
    ]
    roles = [
        ((film * 7 + role * role) % ACTORS + 1, film)
        for film in range(1, FILMS + 1)
        for role in range(CAST)
    ]
    return write_tables(
        tmp_path_factory.mktemp("large_casts"),
        store_customer=[{}] * CUSTOMERS,
        film=[{}] * FILMS,
        actor=table("first_name", *map(str, range(ACTORS - 20))),
        film_actor=table("actor_id film_id", *roles),
        film_category=table(
            "film_id category_id name",
            *((film, film % 5, film % 5) for film in range(40, FILMS)),
        ),
        inventory=table("film_id", *range(1, FILMS + 1)),
        rental=table("customer_id inventory_id rental_date", *rentals),
    )


def run_counting_shuffles(job: Callable[[], DataFrame]) -> tuple[DataFrame, int]:
    """Run a job and return its result and total shuffled row count, including shuffles for its Parquet writes."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def record_shuffled_rows(df: DataFrame) -> None:
        df.collect()
        shuffle_counts.append(count_shuffled_rows(df))

    def instrumented_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_shuffled_rows(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", instrumented_write)
        record_shuffled_rows(result := job())
    return result, sum(shuffle_counts)


def test_favourite_actors_avoids_shuffling_every_appearance(spark, large_casts):
    result, shuffled_rows = run_counting_shuffles(
        lambda: habits.favourite_actors(spark, large_casts)
    )
    assert shuffled_rows < APPEARANCES / 4
    assert_matches_sql(result, FAVOURITE_ACTORS, large_casts)


@pytest.mark.usefixtures("distributed")
def test_partition_count_scales_with_vote_count(spark, large_casts, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5000)
    result = corentals.corental_recommendations(spark, large_casts)
    partition_ids = (
        result.withColumn("task", spark_partition_id()).toArrow()["task"].unique()
    )
    assert len(partition_ids) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_matches_sql(result, CORENTAL_RECOMMENDATIONS, large_casts)


def test_film_neighbours_are_exact_without_shuffling_every_pair(spark):
    histories = [
        [(customer * 5 + i * (customer % 4 + 1)) % 401 for i in range(300)]
        for customer in range(30)
    ]
    renter_counts = Counter(film for history in histories for film in history)
    cooccurrences = {film: Counter() for film in renter_counts}
    for history in histories:
        for i, film in enumerate(history):
            for other in history[i + 1 : i + 1 + tastes.COOCCURRENCE_WINDOW]:
                cooccurrences[film][other] += 1
                cooccurrences[other][film] += 1
    expected = [
        (film, other, renter_counts[other])
        for film, counts in cooccurrences.items()
        for *_, other in sorted(
            (-count, -renter_counts[other], other) for other, count in counts.items()
        )[:10]
    ]

    rentals = [
        (customer, i, film)
        for customer, history in enumerate(histories)
        for i, film in enumerate(history)
    ]
    watched_df = spark.createDataFrame(
        rentals, "customer_id long, first_rented long, film_id long"
    )
    films_df = spark.createDataFrame(
        [*renter_counts.items()], "film_id long, renters long"
    )
    films_df = films_df.withColumn("popularity", col("renters"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model, shuffled_rows = run_counting_shuffles(
            lambda: tastes.compute_film_neighbours(watched_df, films_df)
        )
    assert rows(model, "item", "neighbour", "popularity") == sorted(expected)
    assert shuffled_rows < 6 * len(rentals)


def test_edges_are_not_reshuffled_when_scores_have_more_partitions(spark):
    items_df = spark.range(30_000).selectExpr(
        "id div 6 AS number", "pmod(hash(id), 500) AS item"
    )
    baskets = Baskets(items_df, ["number"], "item")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), closing(
        Network(baskets)
    ) as network:
        scores_df = network.strengths.selectExpr("item", "1.0 AS score")
        for _ in range(3):
            scores_df = (
                network.pass_on(scores_df)
                .groupBy("item")
                .agg(F.sum("amount").alias("score"))
            )
        assert sum(score for _, score in scores_df.collect()) == pytest.approx(500)
        assert count_shuffled_rows(scores_df) < 10_000
