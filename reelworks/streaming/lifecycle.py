"""Incremental lifecycle table updates. Each batch determines the customers to refresh, so late rentals are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelworks.concurrency import run_concurrently
from reelworks.plans.lifecycle import (
    INCREMENTAL_TABLE,
    rebuild_profiles,
    refresh_profiles,
    start_profiles,
)
from reelworks.plans.loads import (
    RENTALS,
    REQUIRED_COLUMNS,
    validate_changes,
    quarantine_changes,
    build_rental_upserts,
    seed_rentals,
)
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import SCHEMAS, Source, open_tables
from reelworks.sources.warehouse import Transaction, publishing
from reelworks.streaming.runner import read_table_stream, start_stream, filter_new_rows

ARRIVED_RENTALS = "arrived_rentals"


def lifecycle_stream(
    spark: SparkSession,
    source: Source,
    rental_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Maintain ``customer_lifecycle_incremental`` from new rental files, starting with an empty rental history.

    A profile requires the customer's full history, which is stored in ``arrived_rentals``. Rentals
    already in that table are ignored, so redelivering a file has no effect.
    """
    with publishing(spark, target) as txn:
        if ARRIVED_RENTALS not in txn:
            txn.declare(ARRIVED_RENTALS, SCHEMAS["rental"])
            start_profiles(txn, open_tables(spark, source), INCREMENTAL_TABLE)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_rentals_df = txn.append(
            ARRIVED_RENTALS,
            filter_new_rows(txn, ARRIVED_RENTALS, batch_df, "rental_id"),
        )
        tables = open_tables(spark, source).stored_in(txn, rental=ARRIVED_RENTALS)
        refresh_profiles(txn, tables, INCREMENTAL_TABLE, new_rentals_df)

    return start_stream(
        read_table_stream(spark, "rental", rental_inbox, files_per_load),
        target,
        "lifecycle",
        process_batch,
        every,
    )


def hourly_load_and_refresh(
    spark: SparkSession,
    source: Source,
    feed_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Start the hourly job: upsert each batch of changes into ``rental``, then refresh the affected profiles.

    The table is seeded from the source rentals. Invalid changes, which here include those without a
    rental ID, are quarantined. Reassigning a rental refreshes both the old and the new customer. Rentals
    and profiles are committed atomically, so an interruption between the two steps loses no data.
    """
    with publishing(spark, target) as txn:
        seed_rentals(txn, open_tables(spark, source))
        if INCREMENTAL_TABLE not in txn:
            rebuild_profiles(
                txn,
                open_tables(spark, source).stored_in(txn, rental=RENTALS),
                INCREMENTAL_TABLE,
            )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        tables = open_tables(spark, source)
        validated_df = materialise(
            validate_changes(batch_df, tables, ("rental_id", *REQUIRED_COLUMNS))
        )

        def upsert_and_refresh() -> None:
            upserts_df = materialise(
                build_rental_upserts(txn, validated_df.where("size(faults) = 0"))
            )
            txn.upsert(RENTALS, upserts_df)
            affected_customers_df = upserts_df.selectExpr(
                "explode(array(customer_id, previous.customer_id)) AS customer_id"
            )
            refresh_profiles(
                txn,
                tables.stored_in(txn, rental=RENTALS),
                INCREMENTAL_TABLE,
                affected_customers_df,
            )

        run_concurrently(
            spark, upsert_and_refresh, lambda: quarantine_changes(txn, validated_df)
        )

    stream_df = read_table_stream(spark, "rental_feed", feed_inbox, files_per_load)
    return start_stream(stream_df, target, "load_and_refresh", process_batch, every)
