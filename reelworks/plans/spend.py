"""Monthly customer spend metrics, grouped by home store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, percentile_approx

from reelworks.functions.money import sum_money
from reelworks.functions.temporal import (
    TimestampLike,
    in_period,
    month_end,
    month_label,
)
from reelworks.operators.joins import join_null_safe
from reelworks.operators.ranking import ranked_histogram, with_ranks
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables

YEAR_START, YEAR_END = "2005-01-01", "2006-01-01"

# Limits the relative rank error of approximate quantiles to 1 / 1000.
QUANTILE_ACCURACY = 1000

_STORE_MONTH_KEY = ["store", "yearmonth"]


def compute_monthly_spend(
    tables: Tables, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute ``total_value`` per paying customer and month for rentals in a period, including refunds.

    Payments are attributed to the rental month, not the payment month. ``store`` is the city of
    the customer's home store, or null if the customer, store or address is unknown.
    """
    rentals = tables.rental.where(in_period("rental_date", start, end))
    store_cities = tables.store.join(tables.address, "address_id").selectExpr(
        "store_id", "city AS store"
    )
    customer_stores = tables.store_customer.join(
        materialise(store_cities), "store_id"
    ).select("customer_id", "store")
    return (
        tables.payment.join(
            rentals.select("rental_id", month_end("rental_date").alias("month")),
            "rental_id",
        )
        .groupBy("customer_id", "month")
        .agg(sum_money("amount").alias("total_value"))
        .join(customer_stores, "customer_id", "left")
        .select(
            "store",
            month_label("month").alias("yearmonth"),
            "customer_id",
            "total_value",
        )
    )


def customer_monthly_value(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = YEAR_START,
    end: TimestampLike = YEAR_END,
) -> DataFrame:
    """Return each paying customer's monthly spend and percent rank within the store (0 is the top spender)."""
    spend = materialise(compute_monthly_spend(open_tables(spark, source), start, end))
    return with_ranks(spend, "total_value", _STORE_MONTH_KEY, descending=True).drop(
        "rank"
    )


def trimmed_customer_value(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = YEAR_START,
    end: TimestampLike = YEAR_END,
    low: float = 0.1,
    high: float = 0.9,
) -> DataFrame:
    """Compute mean spend per store and month for customers with a percent rank strictly between the bounds.

    Tied customers are included or excluded together, and groups left empty by trimming are omitted.
    The mean is computed from a histogram of amounts to avoid sorting individual customers.
    """
    _validate_trim_bounds(low, high)
    spend = compute_monthly_spend(open_tables(spark, source), start, end)
    weighted_mean = F.sum(col("total_value") * col("ties")).cast("double") / F.sum(
        "ties"
    )
    return (
        ranked_histogram(spend, "total_value", _STORE_MONTH_KEY, descending=True)
        .where((col("pct_rank") > low) & (col("pct_rank") < high))
        .groupBy(_STORE_MONTH_KEY)
        .agg(weighted_mean.alias("avg_customer_value"))
        .orderBy(asc_nulls_last("store"), "yearmonth")
    )


def approx_trimmed_customer_value(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = YEAR_START,
    end: TimestampLike = YEAR_END,
    low: float = 0.1,
    high: float = 0.9,
) -> DataFrame:
    """Compute mean spend per store and month between two approximate quantiles, inclusive.

    The cutoffs come from mergeable sketches, so no ranking is needed. Every store-month group is retained.
    """
    _validate_trim_bounds(low, high)
    spend = materialise(
        compute_monthly_spend(open_tables(spark, source), start, end).drop(
            "customer_id"
        )
    )
    cutoffs = (
        spend.groupBy(_STORE_MONTH_KEY)
        .agg(
            percentile_approx(
                "total_value", [float(low), float(high)], QUANTILE_ACCURACY
            ).alias("cuts")
        )
        .selectExpr(*_STORE_MONTH_KEY, "cuts[0] AS low_cut", "cuts[1] AS high_cut")
    )
    in_range_value = expr(
        "if(total_value BETWEEN low_cut AND high_cut, total_value, NULL)"
    )
    return (
        join_null_safe(spend, materialise(cutoffs), _STORE_MONTH_KEY)
        .groupBy(_STORE_MONTH_KEY)
        .agg(
            count("*").alias("customers"),
            F.max("low_cut").alias("low_cut"),
            F.max("high_cut").alias("high_cut"),
            count(in_range_value).alias("kept"),
            (F.sum(in_range_value).cast("double") / count(in_range_value)).alias(
                "avg_customer_value"
            ),
        )
    )


def _validate_trim_bounds(low: float, high: float) -> None:
    if not 0 <= low < high <= 1:
        raise ValueError(
            f"trim bounds must satisfy 0 <= low < high <= 1, not {low} and {high}"
        )
