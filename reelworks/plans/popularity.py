"""Rental popularity metrics: top films per category, film rankings and distinct renter counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from reelworks.functions.temporal import (
    TimestampLike,
    in_period,
    month_end,
    month_label,
)
from reelworks.operators.ranking import top_k, with_ranks
from reelworks.plans.facts import get_rented_films, watch_counts
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables

# Each HyperLogLog sketch has 2^14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def count_rentals_by_title(tables: Tables, *group_cols: str) -> DataFrame:
    """Compute ``number_of_rentals`` by ``category`` name, ``film`` title and the rental columns in ``group_cols``.

    A rental counts once in each of its film's categories. Uncategorised films have a null category, and
    rentals with no matching inventory or film are null in both columns. Rentals are pre-aggregated before each join.
    """
    total_rentals = F.sum("number_of_rentals").alias("number_of_rentals")
    categories = tables.film_category.selectExpr("film_id", "name AS category")
    film_lookup = tables.film.selectExpr("film_id", "title AS film").join(
        categories, "film_id", "left"
    )
    return (
        tables.rental.groupBy(*group_cols, "inventory_id")
        .agg(count("*").alias("number_of_rentals"))
        .join(
            tables.inventory.select("inventory_id", "film_id"), "inventory_id", "left"
        )
        .groupBy(*group_cols, "film_id")
        .agg(total_rentals)
        .join(film_lookup, "film_id", "left")
        .groupBy(*group_cols, "category", "film")
        .agg(total_rentals)
    )


def rank_top_titles(rental_counts: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Return the top ``k`` titles per category from ``count_rentals_by_title``, with their rank in ``place``.

    Ties are broken by title.
    """
    return top_k(
        rental_counts,
        [*group_cols, "category"],
        [desc("number_of_rentals"), asc_nulls_last("film")],
        k,
    )


def top_films_by_category(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = "2005-01-01",
    end: TimestampLike = "2005-07-01",
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most rented titles per category for ``[start, end)``.

    Films with the same title are grouped together, as are categories with the same name.
    """
    tables = open_tables(spark, source)
    rental_counts = count_rentals_by_title(
        tables.replace(rental=tables.rental.where(in_period("rental_date", start, end)))
    )
    return (
        rank_top_titles(rental_counts, k)
        .orderBy(asc_nulls_last("category"), "place")
        .drop("place")
    )


def film_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time rentals, distinct renters and rank by rental count for each rented film in the film table."""
    tables = open_tables(spark, source)
    film_stats = (
        watch_counts(get_rented_films(tables))
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("film_rentals"), count("*").alias("renters"))
        .join(tables.film.select("film_id", "title"), "film_id")
    )
    ranked = with_ranks(materialise(film_stats), "film_rentals", descending=True)
    return ranked.selectExpr(
        "film_id", "title", "film_rentals", "renters", "rank AS popularity_rank"
    )


def approx_distinct_renters(spark: SparkSession, source: Source) -> DataFrame:
    """Return rental counts and approximate distinct renters per category, by month and overall (``all``).

    Builds a HyperLogLog sketch per month and unions them for the overall count, so customer IDs are never shuffled.
    """
    tables = open_tables(spark, source)
    inventory_categories = tables.inventory.join(
        tables.film_category, "film_id"
    ).select("inventory_id", "category_id")
    periods = explode(array(month_label("month"), lit("all")))
    return (
        tables.rental.join(inventory_categories, "inventory_id")
        .groupBy("category_id", month_end("rental_date").alias("month"))
        .agg(
            count("*").alias("rentals"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("yearmonth", periods)
        .groupBy("category_id", "yearmonth")
        .agg(
            F.sum("rentals").alias("rentals"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("renters"),
        )
    )
