"""Rewards for customers who exceed both payment count and amount thresholds in a calendar month."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lag, trunc, when, year

from reelworks.functions.money import sum_money
from reelworks.functions.temporal import TimestampLike, get_run_timestamp, month_end
from reelworks.sources.tables import Source, open_tables

MIN_PAYMENTS = 3
MIN_AMOUNT = Decimal("20.00")
MONTHS_BACK = 3


def _qualifies_for_reward(min_payments: int, min_amount: Decimal) -> Column:
    """Build the reward eligibility predicate. Both thresholds are exclusive.

    Refunds, zero amounts and duplicate charges each count as a payment.
    """
    if min_payments <= 0 or min_amount <= 0:
        raise ValueError(
            f"reward thresholds must be above zero, not {min_payments} and {min_amount}"
        )
    return (col("payments") > min_payments) & (
        col("total_amount") > Decimal(str(min_amount))
    )


def _aggregate_monthly_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy(
        "customer_id", month_end("payment_date").alias("month_end")
    ).agg(count("*").alias("payments"), sum_money("amount").alias("total_amount"))


def rewards_report(
    spark: SparkSession,
    source: Source,
    min_payments: int = MIN_PAYMENTS,
    min_amount: Decimal = MIN_AMOUNT,
    report_date: TimestampLike | None = None,
) -> DataFrame:
    """Return customers who qualified in the calendar month three months before ``report_date`` (default: today)."""
    is_eligible = _qualifies_for_reward(min_payments, min_amount)
    tables = open_tables(spark, source)
    report_month = trunc(get_run_timestamp(spark, report_date).cast("date"), "month")
    start, end = (
        add_months(report_month, -offset).cast("timestamp_ntz")
        for offset in (MONTHS_BACK, MONTHS_BACK - 1)
    )
    payments = tables.payment.where(
        (col("payment_date") >= start) & (col("payment_date") < end)
    )
    return tables.store_customer.join(
        _aggregate_monthly_payments(payments).where(is_eligible), "customer_id", "semi"
    )


def july_2005_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rewards report for July 2005, using a report date of 2005-10-15."""
    return rewards_report(spark, source, report_date="2005-10-15")


def rewards_history(
    spark: SparkSession,
    source: Source,
    min_payments: int = MIN_PAYMENTS,
    min_amount: Decimal = MIN_AMOUNT,
) -> DataFrame:
    """Return each known customer's qualifying months, with a running count of consecutive months in ``streak``."""
    is_eligible = _qualifies_for_reward(min_payments, min_amount)
    tables = open_tables(spark, source)
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = col("month")
    is_streak_start = ~lag(month).over(customer_window).eqNullSafe(month - 1)
    return (
        _aggregate_monthly_payments(tables.payment)
        .where(is_eligible)
        .join(tables.store_customer, "customer_id", "semi")
        .withColumn("month", year("month_end") * 12 + F.month("month_end"))
        .withColumn("streak_start", when(is_streak_start, month))
        .withColumn("streak", month - F.max("streak_start").over(customer_window) + 1)
        .drop("month", "streak_start")
    )
