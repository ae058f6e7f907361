"""Helpers for building small test tables and comparing results."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelworks.operators import sizing, skew
from reelworks.sources.tables import SCHEMAS

# Maps each Spark SQL type to its Arrow type and the default value for columns a test omits.
_TYPES = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "smallint": (pa.int16(), 3),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), True),
    "date": (pa.date32(), "2004-01-01"),
    "timestamp_ntz": (pa.timestamp("us"), "2005-03-01"),
    "decimal(4,2)": (pa.decimal128(4, 2), "1.00"),
    "decimal(5,2)": (pa.decimal128(5, 2), "1.00"),
    "array<string>": (pa.list_(pa.string()), None),
}


def table(columns: str, *values) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple or single value per row."""
    return [
        dict(
            zip(columns.split(), row if isinstance(row, tuple) else (row,), strict=True)
        )
        for row in values
    ]


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    """Write one table as a Parquet file. The first column defaults to the 1-based row number."""
    columns = {}
    for position, (column, data_type) in enumerate(
        re.findall(r"(\w+) (\w+(?:\(.*?\)|<.*?>)?)", SCHEMAS[table_name])
    ):
        arrow_type, default = _TYPES[data_type]
        values = [
            row.get(column, default if position else row_number)
            for row_number, row in enumerate(records, 1)
        ]
        if isinstance(default, str):
            string_values = [None if value is None else str(value) for value in values]
            columns[column] = pa.array(string_values, pa.string()).cast(arrow_type)
        else:
            columns[column] = pa.array(values, arrow_type)
    assert all(
        row.keys() <= columns.keys() for row in records
    ), f"unknown column in {table_name}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_export_rows(**files: list[str]) -> list[dict]:
    """Build ``dump_line`` rows from lists of lines keyed by table name, with an optional ``_<number>`` suffix."""
    return [
        {
            "file_name": f"{file_stem}.dat",
            "table_name": re.sub(r"_\d+$", "", file_stem),
            "line": line,
        }
        for file_stem, lines in files.items()
        for line in lines
    ]


def in_order(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""

    def sort_key(value):
        return (
            value is None,
            [*map(sort_key, value)] if isinstance(value, (list, tuple)) else value,
        )

    return sorted(
        in_order(result.select(list(columns)) if columns else result), key=sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> int:
    """Check column names, types and values against DuckDB, and return the number of rows."""

    def get_column_types(arrow_table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in arrow_table.schema
        ]

    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    collect_rows = in_order if ordered else rows
    assert collect_rows(actual) == collect_rows(expected)
    return actual.num_rows


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def assert_scalable(result: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDFs."""
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|\w+Python|\w+InPandas",
        get_physical_plan(result),
    )


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force multiple partitions and shuffle joins on small data, and run ``assert_scalable`` on each Parquet write."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, shuffle_conf):
        patch.setattr(sizing, "ONE_TASK_BYTES", 0)
        patch.setattr(skew, "MIN_HOT_ROWS", 0)
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[object, Future]]:
    """Run ``check`` concurrently on the ``job`` parameter of each selected test in a class fixture's class.

    Jobs on small tables mostly wait on Spark planning and scheduling, so several take about as long as one.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {job: pool.submit(check, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)
