"""Customer billing reports. Rentals are charged to the renter, and payments are credited to the payer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    least,
    lit,
    make_dt_interval,
    when,
)

from reelworks.functions.money import to_money, sum_money
from reelworks.functions.temporal import (
    HISTORY_END,
    TimestampLike,
    timestamp_literal,
    month_end,
    whole_days_between,
)
from reelworks.operators.ordered import with_running_aggregates
from reelworks.plans.facts import (
    get_rentals_with_charges,
    get_inventory_with_film,
    filter_open_rentals,
)
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables

# A copy counts as lost once it is overdue by more than this many times its rental duration.
LOST_AFTER_DURATIONS = 2

# Ageing buckets in ascending order: output column name to maximum age in whole days.
AGE_BANDS = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90}


def account_entries(tables: Tables) -> DataFrame:
    """Return one row per charge or payment, with its ``kind``, ``entry_id``, ``entry_time`` and signed ``amount``.

    The components ``rental_rate``, ``late_fee``, ``charge`` and ``paid`` are null where they do not apply.
    """
    charges_df = get_rentals_with_charges(tables).selectExpr(
        "'charge' AS kind",
        "rental_id AS entry_id",
        "customer_id",
        "rental_date AS entry_time",
        "charge AS amount",
        "rental_rate",
        "late_fee",
        "charge",
    )
    payments_df = tables.payment.selectExpr(
        "'payment' AS kind",
        "payment_id AS entry_id",
        "customer_id",
        "payment_date AS entry_time",
        "-amount AS amount",
        "amount AS paid",
    )
    return charges_df.unionByName(payments_df, allowMissingColumns=True)


def compute_balances(tables: Tables, entries_df: DataFrame) -> DataFrame:
    """Sum ``account_entries`` rows into fees, payments and balance per known customer, defaulting to 0.00."""
    totals_df = entries_df.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("rental_fees"),
        F.sum("late_fee").alias("late_fees"),
        F.sum("paid").alias("payments"),
    )
    return (
        tables.store_customer.select("customer_id")
        .join(totals_df, "customer_id", "left")
        .withColumns(
            {
                column: to_money(column)
                for column in ("rental_fees", "late_fees", "payments")
            }
        )
        .withColumn("balance", to_money(expr("rental_fees + late_fees - payments")))
    )


def get_customer_balance(
    spark: SparkSession,
    source: Source,
    cutoff: TimestampLike = "2005-09-01",
    customer_id: int | None = None,
) -> DataFrame:
    """Return balances as of ``cutoff`` (inclusive) for all customers, or only ``customer_id`` if given.

    A rental made by the cutoff is charged its full late fee, even if it was returned later.
    """
    tables = open_tables(spark, source)
    if customer_id is not None:
        tables = tables.replace(
            store_customer=tables.store_customer.where(
                col("customer_id") == customer_id
            )
        )
    return compute_balances(
        tables,
        account_entries(tables).where(col("entry_time") <= timestamp_literal(cutoff)),
    )


def month_end_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return charges, payments and closing balance for each account and month with activity."""
    running_window = Window.partitionBy("customer_id").orderBy("month_end")
    return (
        account_entries(open_tables(spark, source))
        .groupBy("customer_id", month_end("entry_time").alias("month_end"))
        .agg(sum_money("charge").alias("charges"), sum_money("paid").alias("payments"))
        .withColumn(
            "balance",
            to_money(F.sum(col("charges") - col("payments")).over(running_window)),
        )
    )


def customer_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return every charge and payment with the account's running balance. Charges sort first on equal timestamps."""
    entries_df = account_entries(open_tables(spark, source)).select(
        "kind",
        "entry_id",
        "customer_id",
        "entry_time",
        to_money("amount").alias("amount"),
    )
    order = ["entry_time", "kind", "entry_id"]
    ledger_df = with_running_aggregates(
        materialise(entries_df), ["customer_id"], order, balance=("sum", "amount")
    )
    return ledger_df.withColumn("balance", to_money("balance"))


def receivables_ageing(
    spark: SparkSession, source: Source, report_time: TimestampLike = HISTORY_END
) -> DataFrame:
    """Return accounts with an outstanding balance at ``report_time``, split into ageing buckets.

    Payments settle the oldest charges first (FIFO), so the balance consists of the newest ones. This needs
    only one sum per bucket rather than a ledger. Any amount beyond the last bucket is reported as ``older``.
    """
    age_days = whole_days_between(col("entry_time"), timestamp_literal(report_time))
    balance = sum_money("amount")
    bucket_cols, allocated = [], lit(0)
    for name, max_days in AGE_BANDS.items():
        cumulative_owed = least(
            balance, sum_money(when(age_days <= max_days, col("charge")))
        )
        bucket_cols.append(to_money(cumulative_owed - allocated).alias(name))
        allocated = cumulative_owed
    return (
        account_entries(open_tables(spark, source))
        .where(col("entry_time") <= timestamp_literal(report_time))
        .groupBy("customer_id")
        .agg(
            balance.alias("balance"),
            *bucket_cols,
            to_money(balance - allocated).alias("older")
        )
        .where("balance > 0")
    )


def rental_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals whose total payments differ from their charge, with a count of duplicate payments.

    A payment counts towards ``double_charges`` if an earlier one for the rental has the same payer, amount and time.
    """
    tables = open_tables(spark, source)
    duplicate_count = count("*") - count_distinct(
        "customer_id", "amount", "payment_date"
    )
    payments_df = tables.payment.groupBy("rental_id").agg(
        F.sum("amount").alias("paid"), duplicate_count.alias("double_charges")
    )
    status = (
        when(isnull("paid"), "unpaid")
        .when(col("paid") < col("charge"), "underpaid")
        .otherwise("overpaid")
    )
    return (
        get_rentals_with_charges(tables)
        .join(payments_df, "rental_id", "left")
        .select(
            "rental_id",
            "customer_id",
            to_money("charge").alias("due"),
            to_money("paid").alias("paid"),
            status.alias("status"),
            coalesce("double_charges", lit(0)).alias("double_charges"),
        )
        .where("paid != due")
    )


def overdue_rentals(
    spark: SparkSession, source: Source, report_time: TimestampLike = HISTORY_END
) -> DataFrame:
    """Return open rentals that are past due, with customer contact details and any replacement cost.

    ``replacement_due`` is the film's replacement cost once the copy counts as lost. It is informational
    only and is not included in any balance.
    """
    tables = open_tables(spark, source)
    inventory_df = get_inventory_with_film(
        tables, "title", "rental_duration", "replacement_cost"
    )
    contacts_df = tables.store_customer.join(
        tables.address, "address_id", "left"
    ).select("customer_id", "email", "phone")
    is_lost = col("days_overdue") > col("rental_duration") * LOST_AFTER_DURATIONS
    return (
        filter_open_rentals(tables.rental)
        .join(inventory_df, "inventory_id")
        .withColumn(
            "due_date", col("rental_date") + make_dt_interval("rental_duration")
        )
        .where(col("due_date") < timestamp_literal(report_time))
        .withColumn(
            "days_overdue",
            whole_days_between(col("due_date"), timestamp_literal(report_time)),
        )
        .withColumn(
            "replacement_due",
            when(is_lost, col("replacement_cost")).otherwise(0).cast("decimal(5,2)"),
        )
        .join(contacts_df, "customer_id", "left")
        .select(
            "rental_id",
            "customer_id",
            "email",
            "phone",
            "title",
            "due_date",
            "days_overdue",
            "replacement_due",
        )
    )
