"""Inventory availability. A copy is checked out while any of its rentals is open, even if a later one was returned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
)

from reelworks.functions.temporal import (
    TimestampLike,
    timestamp_literal,
    seconds_between,
)
from reelworks.operators.ordered import with_running_aggregates
from reelworks.plans.facts import filter_open_rentals
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables


def get_checked_out_copies(rentals: DataFrame) -> DataFrame:
    """Return each checked-out copy with its ``open_rentals`` count and its latest open rental's customer and date."""
    latest_rental = F.max(struct("rental_date", "rental_id", "customer_id"))
    return (
        filter_open_rentals(rentals)
        .groupBy("inventory_id")
        .agg(count("*").alias("open_rentals"), latest_rental.alias("latest"))
        .select(
            "inventory_id", "open_rentals", "latest.customer_id", "latest.rental_date"
        )
    )


def get_stock_status(copies: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return the ``in_stock`` flag, ``open_rentals`` count and current renter for each given copy."""
    return (
        copies.select("inventory_id")
        .join(get_checked_out_copies(rentals), "inventory_id", "left")
        .selectExpr(
            "inventory_id",
            "open_rentals IS NULL AS in_stock",
            "coalesce(open_rentals, 0) AS open_rentals",
            "customer_id",
        )
    )


def _get_stock_status_by_ids(
    tables: Tables, inventory_ids: Sequence[int] | None
) -> DataFrame:
    if inventory_ids is None:
        return get_stock_status(tables.inventory, tables.rental)
    unique_ids = list(dict.fromkeys(inventory_ids))
    requested_copies = tables.spark.createDataFrame(
        [(value,) for value in unique_ids], "inventory_id bigint"
    )
    existing_copies = tables.inventory.where(col("inventory_id").isin(unique_ids))
    return get_stock_status(
        requested_copies, tables.rental.join(existing_copies, "inventory_id", "semi")
    )


def inventory_in_stock(
    spark: SparkSession, source: Source, inventory_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return whether each copy is in stock, optionally for the given IDs only. Unknown IDs count as in stock."""
    return _get_stock_status_by_ids(open_tables(spark, source), inventory_ids).select(
        "inventory_id", "in_stock"
    )


def inventory_held_by_customer(
    spark: SparkSession, source: Source, inventory_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the customer on each copy's latest open rental (null if none), optionally for the given IDs only."""
    return _get_stock_status_by_ids(open_tables(spark, source), inventory_ids).select(
        "inventory_id", "customer_id"
    )


def _filter_copies(
    tables: Tables, film_id: int | None, store_id: int | None, join_type: str
) -> DataFrame:
    copies = tables.inventory
    for column, value in {"film_id": film_id, "store_id": store_id}.items():
        if value is not None:
            copies = copies.where(col(column) == value)
    checked_out_ids = (
        filter_open_rentals(tables.rental).select("inventory_id").distinct()
    )
    return copies.join(checked_out_ids, "inventory_id", join_type).select(
        "film_id", "store_id", "inventory_id"
    )


def film_in_stock(
    spark: SparkSession,
    source: Source,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return in-stock copies, optionally filtered by film or store."""
    return _filter_copies(open_tables(spark, source), film_id, store_id, "anti")


def film_not_in_stock(
    spark: SparkSession,
    source: Source,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return checked-out copies, optionally filtered by film or store."""
    return _filter_copies(open_tables(spark, source), film_id, store_id, "semi")


def overlapping_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Find rentals that started while an earlier rental of the same copy was still open.

    A reverse chronological sweep over each copy's events avoids a self-join. Each return increments
    a running count and its checkout decrements it, so the count at a checkout is the number of
    earlier overlapping rentals (``blockers``). The first blocker is the earliest rental whose
    return event has already been processed.
    """
    has_duration = "return_date IS NULL OR return_date > rental_date"
    events = (
        open_tables(spark, source)
        .rental.selectExpr(
            "*", f"{has_duration} AS lasts", "explode(array(false, true)) AS is_return"
        )
        .where("lasts OR NOT is_return")
        .selectExpr(
            "inventory_id",
            "rental_id",
            "is_return",
            "if(is_return, return_date, rental_date) AS time",
            "CASE WHEN is_return THEN 1 WHEN lasts THEN -1 ELSE 0 END AS step",
            "if(is_return, struct(rental_date, rental_id), NULL) AS loan",
        )
    )
    order_by = [desc_nulls_first("time"), "is_return", desc("rental_id")]
    return (
        with_running_aggregates(
            events,
            ["inventory_id"],
            order_by,
            blockers=("sum", "step"),
            earliest=("min", "loan"),
        )
        .where("NOT is_return AND blockers > 0")
        .selectExpr(
            "rental_id",
            "inventory_id",
            "blockers",
            "earliest.rental_id AS first_blocker_id",
        )
    )


def get_loan_intervals(
    rentals: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return each copy's loan intervals, from ``taken`` to ``back``, clipped to a period.

    Overlap with earlier loans of the same copy is trimmed to avoid double counting.
    """
    loans = rentals.where(col("rental_date") < timestamp_literal(end)).select(
        "rental_id",
        "inventory_id",
        greatest("rental_date", timestamp_literal(start)).alias("taken"),
        least("return_date", timestamp_literal(end)).alias("back"),
    )
    loans = with_running_aggregates(
        loans.where("taken < back"),
        ["inventory_id"],
        ["taken", "rental_id"],
        before=True,
        out_until=("max", "back"),
    )
    return (
        loans.withColumn("taken", greatest("taken", "out_until"))
        .where("taken < back")
        .drop("out_until")
    )


def copy_utilisation(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = "2005-01-01",
    end: TimestampLike = "2006-01-01",
) -> DataFrame:
    """Compute the fraction of a period that copies were on loan and the idle copy count, per film and store.

    This identifies surplus inventory, whereas ``film_stockouts`` identifies shortages.
    """
    tables = open_tables(spark, source)
    loan_time_per_copy = (
        get_loan_intervals(tables.rental, start, end)
        .groupBy("inventory_id")
        .agg(F.sum(seconds_between(col("taken"), col("back"))).alias("seconds_out"))
    )
    loan_seconds = coalesce(F.sum("seconds_out"), lit(0)).cast("double")
    capacity_seconds = count("*") * seconds_between(
        timestamp_literal(start), timestamp_literal(end)
    ).cast("double")
    return (
        tables.inventory.join(loan_time_per_copy, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(
            count("*").alias("copies"),
            count_if(isnull("seconds_out")).alias("idle_copies"),
            try_divide(loan_seconds, capacity_seconds).alias("utilisation"),
        )
    )


def film_stockouts(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = "2005-01-01",
    end: TimestampLike = "2006-01-01",
) -> DataFrame:
    """Compute the count and duration of stockouts (all copies on loan) per film and store within a period.

    A sweep over ``get_loan_intervals`` keeps a running count of checked-out copies. Total duration
    is the sum of the stockout end times minus the sum of their start times.
    """
    tables = open_tables(spark, source)
    film_store_key = ["film_id", "store_id"]
    loans_with_inventory = get_loan_intervals(tables.rental, start, end).join(
        tables.inventory, "inventory_id"
    )
    loans = materialise(
        loans_with_inventory.select(*film_store_key, "rental_id", "taken", "back")
    )
    events = loans.selectExpr(
        *film_store_key, "rental_id", "stack(2, taken, 1, back, -1) AS (time, step)"
    )
    copy_counts = materialise(
        tables.inventory.groupBy(film_store_key).agg(count("*").alias("copies"))
    )
    return (
        with_running_aggregates(
            events, film_store_key, ["time", "rental_id"], out=("sum", "step")
        )
        .join(copy_counts, film_store_key)
        .where("greatest(out, out - step) = copies")
        # A stockout and a restock at the same timestamp cancel out, regardless of processing order.
        .groupBy(*film_store_key, "copies", "time")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
        .groupBy(*film_store_key, "copies")
        .agg(
            count_if(col("step") > 0).alias("stockouts"),
            F.sum(col("step") * seconds_between(col("time"), timestamp_literal(end)))
            .cast("double")
            .alias("seconds_out"),
        )
    )
