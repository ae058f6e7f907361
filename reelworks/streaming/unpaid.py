"""Match the rental and payment streams, handling out-of-order arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from reelworks.concurrency import run_concurrently
from reelworks.functions.temporal import timestamp_literal
from reelworks.sources.scratch import materialise
from reelworks.sources.warehouse import Transaction, publishing
from reelworks.streaming.runner import (
    read_rental_payment_stream,
    start_stream,
    split_batch_by_table,
)

FLAGGED = "unpaid_rentals"
AWAITING = "rentals_awaiting_payment"
RECEIPTS = "payment_receipts"

GRACE_DAYS = 7

_LATEST_RENTAL_METADATA_KEY = "latest_rental_date"
_RENTAL_COLUMNS = ["rental_id", "customer_id", "rental_date"]


def unpaid_rentals_stream(
    spark: SparkSession,
    rental_inbox: str,
    payment_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Maintain ``unpaid_rentals``: rentals with no positive payment within a week before or after the rental date.

    A rental is flagged once it is more than a week older than the latest rental. The flag is
    retracted if a payment dated within the grace period arrives later. A watermarked stream-stream
    join cannot retract rows, so both sides are stored: each batch's rentals are joined to all
    ``payment_receipts``, and its payments are joined to ``rentals_awaiting_payment``.
    """
    with publishing(spark, target) as update:
        update.declare(RECEIPTS, "rental_id bigint, payment_date timestamp_ntz")
        for table in (AWAITING, FLAGGED):
            update.declare(
                table,
                "rental_id bigint, customer_id bigint, rental_date timestamp_ntz",
                ["rental_id"],
            )

    stream_df = read_rental_payment_stream(
        spark, files_per_load, rental=rental_inbox, payment=payment_inbox
    )
    return start_stream(stream_df, target, FLAGGED, _process_batch, every)


def _process_batch(update: Transaction, load: DataFrame) -> None:
    batch_tables = split_batch_by_table(load)
    grace_period = make_dt_interval(lit(GRACE_DAYS))
    previous_max_date = timestamp_literal(update.notes.get(_LATEST_RENTAL_METADATA_KEY))
    rentals = batch_tables["rental"].select(_RENTAL_COLUMNS)
    receipts, update.notes[_LATEST_RENTAL_METADATA_KEY] = run_concurrently(
        update.spark,
        lambda: update.append(RECEIPTS, batch_tables["payment"].where("amount > 0")),
        lambda: rentals.agg(
            greatest(F.max("rental_date"), previous_max_date).cast("string")
        ).first()[0],
    )

    def find_paid_rentals(pending_rentals: DataFrame, payments: DataFrame) -> DataFrame:
        within_grace_period = (
            F.abs(col("payment_date") - col("rental_date")) <= grace_period
        )
        return (
            pending_rentals.join(payments, "rental_id")
            .where(within_grace_period)
            .selectExpr(*_RENTAL_COLUMNS, "true AS is_paid")
        )

    is_due = (
        col("rental_date")
        < timestamp_literal(update.notes[_LATEST_RENTAL_METADATA_KEY]) - grace_period
    )
    newly_due = update.read(AWAITING).where(
        is_due & (col("rental_date") >= previous_max_date - grace_period)
    )
    status_updates = materialise(
        rentals.union(newly_due)
        .withColumn("is_paid", lit(False))
        .union(
            find_paid_rentals(rentals, update.lookup(RECEIPTS, rentals, ["rental_id"]))
        )
        .union(
            find_paid_rentals(
                update.lookup(AWAITING, receipts, ["rental_id"]), receipts
            )
        )
        .groupBy(_RENTAL_COLUMNS)
        .agg(bool_or("is_paid").alias("is_paid"))
    )
    run_concurrently(
        update.spark,
        lambda: update.upsert(AWAITING, status_updates, remove=col("is_paid")),
        lambda: update.upsert(
            FLAGGED, status_updates.where(is_due), remove=col("is_paid")
        ),
    )
