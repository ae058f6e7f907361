"""Streaming ingestion of exported text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from reelworks.concurrency import run_concurrently
from reelworks.sources.export import (
    assign_line_ids,
    parse_lines,
    to_quarantine_rows,
    read_text_lines,
    to_typed_rows,
)
from reelworks.sources.layouts import LAYOUTS
from reelworks.sources.warehouse import Transaction, publishing
from reelworks.streaming.runner import create_file_stream_reader, start_stream


def export_files_stream(
    spark: SparkSession,
    inbox: str,
    target: str,
    table: str = "rental",
    every: str | None = None,
    files_per_load: int | None = None,
) -> StreamingQuery:
    """Append each new text file in ``inbox`` to ``<table>_from_files`` exactly once.

    Files must arrive atomically, by rename or upload. Valid lines are parsed into typed rows
    with their ``file_name``, and malformed lines go to ``<table>_from_files_quarantine``.
    """
    layout = LAYOUTS[table]
    output_table = f"{table}_from_files"
    with publishing(spark, target) as txn:
        txn.declare(output_table, f"file_name string, {layout.schema}")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parsed_df = parse_lines(assign_line_ids(batch_df, lit(table)), [layout])
        run_concurrently(
            spark,
            lambda: txn.append(
                output_table, to_typed_rows(parsed_df, layout, "file_name")
            ),
            lambda: txn.append(
                f"{output_table}_quarantine",
                to_quarantine_rows(parsed_df.where("malformed")),
            ),
        )

    return start_stream(
        read_text_lines(create_file_stream_reader(spark, files_per_load), str(inbox)),
        target,
        output_table,
        process_batch,
        every,
    )
