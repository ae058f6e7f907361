"""Shared streaming helpers for reading micro-batches from a directory and processing each exactly once.

State is stored in the published tables rather than Spark's state store, for three reasons. Late rows
must never be dropped, so there is no watermark to expire state. Stateful queries run without
adaptive query execution, which handles skewed join keys. Finally, each batch can reload the lookup
tables, so it sees inventory and films added since the stream started.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelworks.sources.scratch import materialise
from reelworks.sources.storage import StoragePath
from reelworks.sources.tables import SCHEMAS
from reelworks.sources.warehouse import Snapshot, Transaction, Warehouse, publishing

_log = logging.getLogger(__name__)

# Spark ignores files this much older than the newest one (default: a week), and renaming a file preserves its mtime.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_load: int | None
) -> DataStreamReader:
    """Create a reader for unprocessed files of any age, optionally limited to ``files_per_load`` per batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_load)
        if files_per_load
        else reader
    )


def read_table_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_load: int | None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the table's declared schema."""
    return (
        create_file_stream_reader(spark, files_per_load)
        .schema(SCHEMAS[table])
        .parquet(str(input_dir))
    )


def read_rental_payment_stream(
    spark: SparkSession, files_per_load: int | None, *, rental: str, payment: str
) -> DataFrame:
    """Union the rental and payment inputs into one stream so that they share a checkpoint."""
    rentals_df, payments_df = (
        read_table_stream(spark, table, input_dir, files_per_load).select(
            struct("*").alias(table)
        )
        for table, input_dir in (("rental", rental), ("payment", payment))
    )
    return rentals_df.unionByName(payments_df, allowMissingColumns=True)


def split_batch_by_table(batch_df: DataFrame) -> dict[str, DataFrame]:
    """Split a batch from ``read_rental_payment_stream`` into its rental and payment DataFrames."""
    return {
        table: batch_df.where(isnotnull(table)).select(f"{table}.*")
        for table in batch_df.columns
    }


def filter_new_rows(
    txn: Transaction, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate the batch by ``key`` and drop rows whose key is already in ``table``."""
    return batch_df.dropDuplicates([key]).join(
        txn.lookup(table, batch_df, [key]), key, "anti"
    )


def deduplicate_across_batches(
    txn: Transaction, stream_name: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return one row per previously unseen key, regardless of file, and record the keys in ``<stream_name>_<key>s``."""
    seen_keys_table = f"{stream_name}_{key}s"
    txn.declare(seen_keys_table, f"{key} bigint")
    new_rows_df = materialise(filter_new_rows(txn, seen_keys_table, batch_df, key))
    txn.append(seen_keys_table, new_rows_df)
    return new_rows_df


def start_stream(
    stream_df: DataFrame,
    target: str,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the tables at ``target`` in a single transaction.

    With ``trigger_interval`` (such as ``"1 hour"``) the query runs until stopped. Otherwise it processes
    the available data and terminates. Either way it resumes from the checkpoint stored with the tables.
    Each batch ID is committed with the batch's writes, so batches replayed after a restart are skipped.
    Batch IDs are specific to a checkpoint, so the query fails if its checkpoint is lost or replaced.
    """
    last_batch_key = f"last_load.{stream_name}"
    stream_id_key = f"stream_id.{stream_name}"
    checkpoint_dir = f"{target}/_streams/{stream_name}"

    def get_validated_stream_id(snapshot: Snapshot) -> str | None:
        metadata_path = StoragePath(
            stream_df.sparkSession, f"{checkpoint_dir}/metadata"
        )
        stream_id = (
            json.loads(metadata_path.read_text())["id"]
            if metadata_path.exists()
            else None
        )
        if last_batch_key in snapshot.notes and (
            stream_id is None
            or stream_id != snapshot.notes.get(stream_id_key, stream_id)
        ):
            raise RuntimeError(
                f"the checkpoint {checkpoint_dir} was lost or replaced; put it back, or use a new target"
            )
        return stream_id

    get_validated_stream_id(Warehouse(stream_df.sparkSession, target).snapshot())

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with publishing(stream_df.sparkSession, target) as txn:
            txn.notes[stream_id_key] = get_validated_stream_id(txn)
            if batch_id <= txn.notes.get(last_batch_key, -1):
                _log.info(
                    "%s: load %d was published before, and is skipped",
                    stream_name,
                    batch_id,
                )
                return
            _log.info("%s: applying load %d", stream_name, batch_id)
            process_batch(txn, batch_df)
            txn.notes[last_batch_key] = batch_id

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )
