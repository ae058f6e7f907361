"""Rental enrichments shared by many reports.

Referential integrity is not assumed. An inventory item, film or customer is *unknown* when its table
has no row with that id. Each function documents how it handles such rentals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit

from reelworks.functions.temporal import whole_days_between
from reelworks.operators.skew import SkewedGroups, SizedJoin, sized_join
from reelworks.sources.tables import Tables

LATE_FEE_PER_DAY = 1


def get_rented_films(tables: Tables) -> DataFrame:
    """Return rentals of known inventory items, with each item's ``film_id``."""
    return tables.rental.join(
        tables.inventory.select("inventory_id", "film_id"), "inventory_id"
    )


def get_inventory_with_film(tables: Tables, *film_columns: str) -> DataFrame:
    """Return each ``inventory_id`` of a known film, with its ``film_id`` and the requested film columns.

    Joining rentals to this result shuffles them once, by ``inventory_id``, which avoids skew from popular films.
    """
    inventory = tables.inventory.select("inventory_id", "film_id")
    films = tables.film.select("film_id", *film_columns)
    return sized_join(
        inventory, films, ["film_id"], "inner" if film_columns else "semi"
    )


def get_rentals_with_payments(tables: Tables) -> DataFrame:
    """Return every rental with its ``revenue`` and ``payments`` count across all payers. Both are null if unpaid."""

    def aggregate_payments(payments: DataFrame) -> DataFrame:
        return payments.groupBy("rental_id").agg(
            F.sum("amount").alias("revenue"), count("*").alias("payments")
        )

    payment_join = SizedJoin(tables.rental, tables.payment, ["rental_id"])
    return payment_join.join(
        tables.rental, payment_join.per_key(tables.payment, aggregate_payments), "left"
    )


def get_rentals_with_charges(tables: Tables) -> DataFrame:
    """Return rentals of known films with their ``rental_rate``, ``late_fee`` and total ``charge``.

    The late fee is charged per whole day beyond the film's rental duration, and is zero for open rentals.
    """
    days_rented = whole_days_between(col("rental_date"), col("return_date"))
    late_fee = greatest(days_rented - col("rental_duration"), lit(0)) * LATE_FEE_PER_DAY
    return (
        tables.rental.join(
            get_inventory_with_film(tables, "rental_rate", "rental_duration"),
            "inventory_id",
        )
        .withColumn("late_fee", late_fee)
        .withColumn("charge", col("rental_rate") + col("late_fee"))
    )


def watch_counts(rentals: DataFrame) -> DataFrame:
    """Count ``rentals`` per customer and film."""
    return rentals.groupBy("customer_id", "film_id").agg(count("*").alias("rentals"))


def find_skewed_customers(rentals: DataFrame, fan_out: int = 1) -> SkewedGroups:
    """Find customers, such as the walk-in account, with too many rentals for one task at ``fan_out`` rows each."""
    return SkewedGroups(rentals, ["customer_id"], fan_out)


def filter_open_rentals(rentals: DataFrame) -> DataFrame:
    """Keep only rentals that have not been returned."""
    return rentals.where(isnull("return_date"))
