"""Film recommendations using item-based collaborative filtering over all customers' rentals.

For each film, the model stores the films most likely to co-occur with it within a window of a customer's
history (Deshpande and Karypis, 2004). Unlike a latent factor model, it can be applied without scoring
every customer against every film.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    struct,
)

from reelworks.concurrency import run_concurrently
from reelworks.functions.temporal import TimestampLike
from reelworks.operators.ordered import with_row_number
from reelworks.operators.ranking import top_k
from reelworks.operators.skew import SkewedGroups
from reelworks.plans.corentals import top_k_unseen_films, compute_neighbour_votes
from reelworks.plans.facts import get_rented_films
from reelworks.plans.recommendations import popular_unseen
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, open_tables

# Each film in a customer's history co-occurs with this many films on either side of it.
COOCCURRENCE_WINDOW = 8
NUM_NEIGHBOURS = 10

# Histories are split into chunks of this many films, so that a long one is distributed across tasks.
_HISTORY_CHUNK_SIZE = 128

# Pseudo-count added to each film's renter count, to down-weight films with few renters.
_SHRINKAGE = 10

# Votes are fixed-point multiples of this unit, so that their sum does not depend on their order.
_VOTE_UNIT = 1e-9


def _collect_cooccurring_films(
    watched: DataFrame, films: DataFrame, hot_films: SkewedGroups
) -> DataFrame:
    """Return each film in each history with its ``popularity`` and co-occurring films' ``ids`` and ``popularities``."""
    chunk_ids = f"sequence((position - {COOCCURRENCE_WINDOW}) div {_HISTORY_CHUNK_SIZE}, (position + {COOCCURRENCE_WINDOW}) div {_HISTORY_CHUNK_SIZE})"
    history = (
        with_row_number(
            watched, ["customer_id"], ["first_rented", "film_id"], "position"
        )
        .join(films, "film_id", "left")
        .selectExpr(
            "customer_id",
            "position",
            "film_id",
            "popularity",
            f"explode({chunk_ids}) AS stretch",
        )
    )
    before = (
        f"greatest(i - {COOCCURRENCE_WINDOW}, 0) + 1, least(i, {COOCCURRENCE_WINDOW})"
    )
    after = f"i + 2, {COOCCURRENCE_WINDOW}"
    slices = (
        f"concat(slice({name}, {before}), slice({name}, {after})) AS {name}"
        for name in ("ids", "popularities")
    )
    return (
        hot_films.gather(history, ["customer_id", "stretch"])
        .groupBy("customer_id", "stretch")
        .agg(
            sort_array(collect_list(struct("position", "film_id", "popularity"))).alias(
                "run"
            )
        )
        .selectExpr(
            "stretch",
            "run[0].position AS start",
            "run.film_id AS ids",
            "run.popularity AS popularities",
        )
        .selectExpr("*", "posexplode_outer(ids) AS (i, film_id)")
        .where(
            f"(start + i) div {_HISTORY_CHUNK_SIZE} = stretch AND film_id IS NOT NULL"
        )
        .selectExpr("film_id", "popularities[i] AS popularity", *slices)
    )


def compute_film_neighbours(watched: DataFrame, films: DataFrame) -> DataFrame:
    """Return each ``item``'s top neighbours, with co-occurrence probability as ``weight`` and popularity breaking ties.

    Co-occurring films are shuffled as arrays, and exploded into pairs in the task that counts them and keeps the top k.
    """

    def select_top_neighbours(cooccurrences: DataFrame) -> DataFrame:
        # Co-occurrence with a copy that has a null film id becomes a self-pair, emitted in both directions.
        pair_counts = (
            cooccurrences.selectExpr(
                "film_id",
                "popularity",
                "inline(arrays_zip(ids, popularities)) AS (other, rented)",
            )
            .selectExpr(
                "film_id AS a",
                "coalesce(other, film_id) AS b",
                "coalesce(rented, popularity) AS popularity",
            )
            .groupBy("a", "b", "popularity")
            .agg(count("*").alias("together"))
            .withColumn("b", expr("explode(if(a = b, array(a, b), array(b)))"))
        )
        return top_k(
            pair_counts,
            ["a"],
            [desc("together"), desc("popularity"), "b"],
            NUM_NEIGHBOURS,
        )

    hot_films = SkewedGroups(watched, ["film_id"], 2 * COOCCURRENCE_WINDOW)
    probability = col("together") / (col("renters") + _SHRINKAGE)
    return (
        hot_films.per_group(
            _collect_cooccurring_films(watched, films, hot_films), select_top_neighbours
        )
        .join(films.selectExpr("film_id AS a", "renters"), "a")
        .select("a", "b", ceil(probability / _VOTE_UNIT), "popularity")
        .toDF("item", "neighbour", "weight", "popularity")
    )


def learned_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: TimestampLike = "2005-12-01",
    k: int = 10,
) -> DataFrame:
    """Train on rentals before ``cutoff`` and return each renter's ``k`` highest-scoring unseen films.

    Each watched film casts a weighted vote for its neighbours. Short lists are padded with the most
    popular unseen films, with a score of 0.
    """
    watched = materialise(
        get_rented_films(open_tables(spark, source).rented_before(cutoff))
        .groupBy("customer_id", "film_id")
        .agg(count("*").alias("rentals"), F.min("rental_date").alias("first_rented"))
    )
    films = materialise(
        watched.groupBy("film_id").agg(
            F.sum("rentals").alias("popularity"), count("*").alias("renters")
        )
    )
    catalogue = films.selectExpr("film_id", "popularity", "0 AS shelf")
    customers = watched.selectExpr("customer_id", "0 AS shelf").distinct()
    votes, popular = run_concurrently(
        spark,
        lambda: compute_neighbour_votes(
            watched, compute_film_neighbours(watched, films), NUM_NEIGHBOURS
        ),
        lambda: popular_unseen(catalogue, customers, watched, ["shelf"], k),
    )
    fallbacks = popular.selectExpr(
        "customer_id", "film_id", "0 AS weight", "popularity"
    )
    top_films = top_k_unseen_films(
        votes.unionByName(fallbacks),
        watched,
        k,
        NUM_NEIGHBOURS,
        tie_breaks=["popularity"],
    )
    return top_films.withColumn("score", col("score") * _VOTE_UNIT)
