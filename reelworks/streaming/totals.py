"""Streaming counts and sums. Each micro-batch is aggregated into deltas that are added to the stored totals.

Each rental or payment is counted once, so redelivering a file has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from reelworks.concurrency import run_concurrently
from reelworks.functions.money import MONEY_TYPE, sum_money
from reelworks.functions.temporal import (
    day_of,
    truncate_to_hour,
    month_end,
    month_label,
)
from reelworks.operators.joins import join_null_safe
from reelworks.operators.mutations import get_latest_changes
from reelworks.plans.billing import account_entries
from reelworks.plans.popularity import rank_top_titles, count_rentals_by_title
from reelworks.plans.views import get_payments_with_inventory, get_store_labels
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables
from reelworks.sources.warehouse import Transaction, publishing
from reelworks.streaming.runner import (
    read_table_stream,
    read_rental_payment_stream,
    deduplicate_across_batches,
    start_stream,
    split_batch_by_table,
)

HOURLY_COUNTS = "hourly_rentals"
COUNTED_RENTALS = "counted_rentals"
TOP_FILMS = "top_films"
TITLE_COUNTS = "title_rentals"
DAILY_SALES = "daily_store_sales"
BALANCES = "customer_balances"


def _add_deltas_to_totals(txn: Transaction, table: str, deltas: DataFrame) -> DataFrame:
    """Return the stored totals plus ``deltas``, for the keys present in ``deltas``.

    The table's first key column is never null. If it is temporal, only the batch's time range is read.
    """
    key_columns = txn.key(table)
    deltas = materialise(deltas)
    stored_totals = join_null_safe(
        txn.lookup(table, deltas, key_columns[:1]),
        deltas.select(key_columns),
        key_columns,
        "semi",
    )
    sums = (
        F.sum(column).alias(column)
        for column in deltas.columns
        if column not in key_columns
    )
    return (
        stored_totals.select(deltas.columns)
        .union(deltas)
        .groupBy(key_columns)
        .agg(*sums)
    )


def _with_batch(tables: Tables, rental: DataFrame, **other_tables: DataFrame) -> Tables:
    """Replace the fact tables with a batch's rows and prefilter inventory by the batch's rentals."""
    return tables.replace(
        rental=rental,
        inventory=tables.lookup("inventory", rental, ["inventory_id"]),
        **other_tables,
    )


def hourly_rentals_stream(
    spark: SparkSession,
    source: Source,
    feed_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_rentals``, the rental and return counts per store and hour, from the change feed.

    ``counted_rentals`` stores the last change applied for each rental. A newer change retracts the
    previous contribution and adds its own. Rows whose counts both drop to zero are deleted.
    """
    with publishing(spark, target) as txn:
        txn.declare(
            HOURLY_COUNTS,
            "store_id bigint, hour_start timestamp_ntz, rentals bigint, returned bigint",
            ["hour_start", "store_id"],
        )
        txn.declare(
            COUNTED_RENTALS,
            "rental_id bigint, change_id bigint, store_id bigint, rental_date timestamp_ntz, return_date timestamp_ntz",
            ["rental_id"],
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        inventory = open_tables(spark, source).inventory.select(
            "inventory_id", "store_id"
        )
        valid_changes = batch_df.dropna(subset=["rental_id", "rental_date"]).join(
            inventory, "inventory_id"
        )
        applied_changes = txn.lookup(COUNTED_RENTALS, batch_df, ["rental_id"])
        latest_changes = materialise(
            get_latest_changes(valid_changes, applied_changes, "rental_id", "change_id")
        )
        retractions = latest_changes.selectExpr("previous.*", "-1 AS sign")
        deltas = (
            latest_changes.withColumn("sign", lit(1))
            .unionByName(retractions, allowMissingColumns=True)
            .selectExpr(
                "store_id",
                "stack(2, rental_date, sign, 0, return_date, 0, sign) AS (time, rentals, returned)",
            )
            .dropna(subset="time")
            .groupBy("store_id", truncate_to_hour("time").alias("hour_start"))
            .agg(F.sum("rentals").alias("rentals"), F.sum("returned").alias("returned"))
        )
        has_zero_counts = expr("rentals = 0 AND returned = 0")
        run_concurrently(
            spark,
            lambda: txn.upsert(
                HOURLY_COUNTS,
                _add_deltas_to_totals(txn, HOURLY_COUNTS, deltas),
                remove=has_zero_counts,
            ),
            lambda: txn.upsert(COUNTED_RENTALS, latest_changes),
        )

    return start_stream(
        read_table_stream(spark, "rental_feed", feed_inbox, files_per_load),
        target,
        HOURLY_COUNTS,
        process_batch,
        every,
    )


def top_films_stream(
    spark: SparkSession,
    source: Source,
    rental_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Maintain ``top_films``, the ``k`` most rented titles per category and month, from new rentals.

    Counts only increase, so a title can enter the top k only in a batch that contains it. The ranking
    is recomputed from the previous top k and those titles; full counts are stored in ``title_rentals``.
    """
    title_key = ["yearmonth", "category", "film"]
    with publishing(spark, target) as txn:
        txn.declare(
            TITLE_COUNTS,
            "yearmonth string, category string, film string, number_of_rentals bigint",
            title_key,
        )
        txn.declare(
            TOP_FILMS,
            "yearmonth string, category string, place int, film string, number_of_rentals bigint",
            ["yearmonth", "category", "place"],
        )
        if txn.notes.get("chart_length", k) != k:
            txn.overwrite(
                TOP_FILMS, rank_top_titles(txn.read(TITLE_COUNTS), k, "yearmonth")
            )
        txn.notes["chart_length"] = k

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        rentals = deduplicate_across_batches(txn, TOP_FILMS, batch_df, "rental_id")
        tables = _with_batch(
            open_tables(spark, source),
            rentals.withColumn("yearmonth", month_end("rental_date")),
        )
        deltas = count_rentals_by_title(tables, "yearmonth").withColumn(
            "yearmonth", month_label("yearmonth")
        )
        updated_counts = materialise(_add_deltas_to_totals(txn, TITLE_COUNTS, deltas))
        unchanged_counts = join_null_safe(
            txn.read(TOP_FILMS).drop("place"),
            updated_counts.select(title_key),
            title_key,
            "anti",
        )
        run_concurrently(
            spark,
            lambda: txn.overwrite(
                TOP_FILMS,
                rank_top_titles(
                    unchanged_counts.unionByName(updated_counts), k, "yearmonth"
                ),
            ),
            lambda: txn.upsert(TITLE_COUNTS, updated_counts),
        )

    return start_stream(
        read_table_stream(spark, "rental", rental_inbox, files_per_load),
        target,
        TOP_FILMS,
        process_batch,
        every,
    )


def sales_by_store_stream(
    spark: SparkSession,
    source: Source,
    payment_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Maintain ``daily_store_sales`` from new payments, attributing revenue to the store that owns the rented item."""
    with publishing(spark, target) as txn:
        schema = f"store_id bigint, payment_day date, store string, payments bigint, total_sales {MONEY_TYPE}"
        txn.declare(DAILY_SALES, schema, ["payment_day", "store_id"])

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        tables = open_tables(spark, source)
        payments = deduplicate_across_batches(txn, DAILY_SALES, batch_df, "payment_id")
        rentals = tables.lookup("rental", payments, ["rental_id"])
        deltas = (
            get_payments_with_inventory(
                tables.replace(rental=rentals, payment=payments)
            )
            .groupBy("store_id", day_of("payment_date").alias("payment_day"))
            .agg(count("*").alias("payments"), sum_money("amount").alias("total_sales"))
        )
        txn.upsert(
            DAILY_SALES,
            _add_deltas_to_totals(txn, DAILY_SALES, deltas).join(
                get_store_labels(tables), "store_id"
            ),
        )

    return start_stream(
        read_table_stream(spark, "payment", payment_inbox, files_per_load),
        target,
        DAILY_SALES,
        process_batch,
        every,
    )


def customer_balance_stream(
    spark: SparkSession,
    source: Source,
    rental_inbox: str,
    payment_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Maintain ``customer_balances``, each customer's charges minus payments, from new rentals and payments."""
    with publishing(spark, target) as txn:
        schema = f"customer_id bigint, charges {MONEY_TYPE}, payments {MONEY_TYPE}, balance {MONEY_TYPE}"
        txn.declare(BALANCES, schema, ["customer_id"])

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        deduplicated = {
            name: deduplicate_across_batches(txn, BALANCES, df, f"{name}_id")
            for name, df in split_batch_by_table(batch_df).items()
        }
        entries = account_entries(
            _with_batch(open_tables(spark, source), **deduplicated)
        )
        deltas = entries.groupBy("customer_id").agg(
            sum_money("charge").alias("charges"), sum_money("paid").alias("payments")
        )
        totals = _add_deltas_to_totals(txn, BALANCES, deltas)
        txn.upsert(BALANCES, totals.withColumn("balance", expr("charges - payments")))

    stream_df = read_rental_payment_stream(
        spark, files_per_load, rental=rental_inbox, payment=payment_inbox
    )
    return start_stream(stream_df, target, BALANCES, process_batch, every)
