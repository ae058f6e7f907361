"""Export tables as text files in the format that a restore reads."""

import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from reelworks.concurrency import run_concurrently
from reelworks.functions.export_values import serialize_value
from reelworks.sources.export import (
    END_MARKER,
    EXPORT_METADATA_KEY,
    resolve_export_folder,
)
from reelworks.sources.layouts import get_database_layout
from reelworks.sources.published import database_name
from reelworks.sources.storage import StoragePath
from reelworks.sources.tables import PRIMARY_KEYS, Source, open_tables
from reelworks.sources.warehouse import Warehouse


def export_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> str:
    """Write database tables to a new export that replaces the warehouse's previous one, and return its folder.

    Each table is written to a ``table_name=<table>`` subfolder as one UTF-8 file per task, which avoids
    a shuffle. The export is staged in a hidden folder and renamed once all files are complete.
    """
    spark = warehouse.spark
    export_id = uuid.uuid4().hex
    staging_path = f"{warehouse.location}/exports/_{export_id}"
    relative_path = f"exports/{export_id}"
    run_concurrently(
        spark,
        *(
            partial(_write_table, table, df, staging_path)
            for table, df in tables.items()
        ),
    )
    if not StoragePath(spark, staging_path).rename(
        StoragePath(spark, f"{warehouse.location}/{relative_path}")
    ):
        raise OSError(f"could not rename {staging_path}")
    with warehouse.update() as txn:
        txn.notes[EXPORT_METADATA_KEY] = relative_path
    return resolve_export_folder(spark, warehouse.location)


def _write_table(table: str, rows: DataFrame, folder: str) -> None:
    # Use mapInArrow because no Spark expression can append a row to each partition without a shuffle.
    def append_end_marker(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (pa.record_batch(batch.columns, ["line"]) for batch in batches)
        yield pa.record_batch([[END_MARKER]], ["line"])

    serialized_fields = (
        serialize_value(col(field.name), field.type)
        for field in get_database_layout(table).fields
    )
    lines = rows.select(concat_ws("\t", *serialized_fields).alias("line")).mapInArrow(
        append_end_marker, "line string"
    )
    if rows.isEmpty():
        lines = rows.sparkSession.range(0, 1, 1, 1).select(lit(END_MARKER))
    lines.write.option("maxRecordsPerFile", 0).text(
        f"{folder}/table_name={table}", lineSep="\n"
    )


def export_database(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the typed tables without validation, and return the exported data lines with their ``table_name``.

    To read the export in a later job, pass ``target`` as that job's export files.
    """
    tables = open_tables(spark, source)
    folder = export_tables(
        Warehouse(spark, target),
        {database_name(name): tables[name] for name in PRIMARY_KEYS},
    )
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "table_name", "value AS line"
    )
    return lines.where(col("line") != END_MARKER)
