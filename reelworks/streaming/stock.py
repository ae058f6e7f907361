"""Streaming availability updates for each inventory item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelworks.operators.mutations import get_latest_changes
from reelworks.plans.facts import filter_open_rentals
from reelworks.plans.stock import get_stock_status
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, open_tables
from reelworks.sources.warehouse import Transaction, publishing
from reelworks.streaming.runner import read_table_stream, start_stream

STOCK = "stock"
LOANS = "tracked_loans"

_REQUIRED_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id"]
_INVENTORY_KEY = ["inventory_id"]


def stock_stream(
    spark: SparkSession,
    source: Source,
    feed_inbox: str,
    target: str,
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Maintain each inventory item's availability and current renter in ``stock`` from the rental change feed.

    ``tracked_loans`` is seeded with the source's open rentals and then stores the latest change per
    rental, so an out-of-order checkout does not reopen a returned rental. Each change refreshes
    both the rental's current and previous inventory item.
    """
    with publishing(spark, target) as txn:
        tables = open_tables(spark, source)
        open_rentals_df = filter_open_rentals(tables.rental).selectExpr(
            *_REQUIRED_COLUMNS, "return_date", "CAST(NULL AS bigint) AS change_id"
        )
        txn.create(LOANS, open_rentals_df, ["rental_id"])
        txn.create(
            STOCK, get_stock_status(tables.inventory, txn.read(LOANS)), _INVENTORY_KEY
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        tracked_loans_df = txn.lookup(LOANS, batch_df, ["rental_id"])
        latest_changes_df = materialise(
            get_latest_changes(
                batch_df.dropna(subset=_REQUIRED_COLUMNS),
                tracked_loans_df,
                "rental_id",
                "change_id",
            )
        )
        txn.upsert(LOANS, latest_changes_df)
        affected_ids_df = latest_changes_df.selectExpr(
            "explode(array(inventory_id, previous.inventory_id)) AS inventory_id"
        )
        affected_inventory_df = open_tables(spark, source).inventory.join(
            affected_ids_df.distinct(), _INVENTORY_KEY, "semi"
        )
        txn.upsert(
            STOCK,
            get_stock_status(
                affected_inventory_df,
                txn.lookup(LOANS, affected_ids_df, _INVENTORY_KEY),
            ),
        )

    return start_stream(
        read_table_stream(spark, "rental_feed", feed_inbox, files_per_load),
        target,
        STOCK,
        process_batch,
        every,
    )
