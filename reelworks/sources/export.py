"""Read, parse and validate the tab-separated export.

The input is one row per line: ``line_id`` (unique, and increasing within a file), ``file_name``,
``table_name`` and ``line``. Table layouts are passed to Spark as data, so one small expression parses
and validates the lines of all tables in a single scan, without a shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader

from reelworks.functions.export_values import (
    get_fast_path_pattern,
    parse_value,
    is_parsable_as,
    unescape,
)
from reelworks.operators.constraints import find_primary_key_violations
from reelworks.operators.sizing import fits_broadcast
from reelworks.sources.layouts import FIRST_YEAR, LAST_YEAR, RATINGS, Field, TableLayout
from reelworks.sources.scratch import materialise
from reelworks.sources.warehouse import Warehouse

END_MARKER = "\\."
EXPORT_METADATA_KEY = "export_folder"
RAW_LINE_COLUMNS = ("line_id", "file_name", "table_name", "line")
PRIMARY_KEY = ["table_name", "key_1", "key_2"]

_MALFORMED_RULES = ("field_count", "bad_value")
_DOMAINS = {
    "rating": RATINGS,
    "year": [str(year) for year in range(FIRST_YEAR, LAST_YEAR + 1)],
}
_LAYOUT_TYPE = """struct<key_width: int, fields: array<struct<
    name: string, type: string, nullable: boolean, max_length: int, domain: string, parent: string>>>"""


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as one row per line. Large files are read in parallel, one ``block`` per task."""
    lines = reader.text(path, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "*",
    )
    return lines.withColumnRenamed("value", "line")


def assign_line_ids(lines: DataFrame, table_name: Column) -> DataFrame:
    """Convert ``read_text_lines`` output to export lines with struct IDs that sort by file, then position."""
    line_id = struct("file_name", "block", monotonically_increasing_id().alias("index"))
    return materialise(
        lines.withColumns({"line_id": line_id, "table_name": table_name}).select(
            *RAW_LINE_COLUMNS
        )
    )


def resolve_export_folder(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest export published at a location, falling back to the location itself."""
    warehouse = Warehouse(spark, location)
    published_folder = warehouse.snapshot().notes.get(EXPORT_METADATA_KEY)
    return (
        f"{warehouse.location}/{published_folder}"
        if published_folder
        else warehouse.location
    )


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a published export, or from files named ``<table>[_<number>].<extension>``."""
    lines = read_text_lines(spark.read, resolve_export_folder(spark, location))
    inferred_table_name = regexp_replace("file_name", r"(_[0-9]+)?(\..*)?$", "")
    return assign_line_ids(
        lines,
        col("table_name") if "table_name" in lines.columns else inferred_table_name,
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines before each file's first end marker."""
    markers = lines.where(col("line").isin(END_MARKER, END_MARKER + "\r"))
    end_ids = materialise(
        markers.groupBy("file_name").agg(F.min("line_id").alias("end_id"))
    )
    return (
        lines.join(end_ids, "file_name", "left")
        .where("end_id IS NULL OR line_id < end_id")
        .drop("end_id")
    )


def lookup_line_layout(layouts: Sequence[TableLayout]) -> Column:
    """Look up each line's table layout in a constant map."""
    layouts_json = json.dumps({layout.name: asdict(layout) for layout in layouts})
    return from_json(lit(layouts_json), f"map<string, {_LAYOUT_TYPE}>")[
        col("table_name")
    ]


def parse_lines(lines: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Parse the given tables' data lines into unescaped ``values`` and validate them.

    ``faults`` lists each violated ``rule`` with its ``column_name``. ``malformed`` flags lines that
    cannot be parsed. ``fault`` is the violation to report: the first parse error, otherwise the
    first violation, or null if the line is valid.
    """
    fields = lookup_line_layout(layouts)["fields"]
    data_types = sorted({field.type for layout in layouts for field in layout.fields})

    def validate_field(value: Column, field: Column) -> Column:
        return _violation_struct(
            field["name"], _field_violation(value, field, data_types)
        )

    field_violations = F.filter(
        zip_with("values", fields, validate_field), lambda v: v["rule"].isNotNull()
    )
    field_count_violation = array(_violation_struct(lit(None), lit("field_count")))
    violations = (
        when(col("plain"), array())
        .when(size("values") == size(fields), field_violations)
        .otherwise(field_count_violation)
    )
    parse_error = get(
        F.filter("faults", lambda v: v["rule"].isin(*_MALFORMED_RULES)), 0
    )
    return (
        filter_data_lines(lines)
        .where(col("table_name").isin([layout.name for layout in layouts]))
        .withColumns(
            {"values": _parse_field_values(), "plain": _matches_fast_path(layouts)}
        )
        # The explode blocks predicate pushdown, which would re-parse the line for each downstream filter.
        .select(*RAW_LINE_COLUMNS, "values", explode(array(violations)).alias("faults"))
        .withColumns(
            {
                "malformed": parse_error.isNotNull(),
                "fault": coalesce(parse_error, get("faults", 0)),
            }
        )
    )


def _parse_field_values() -> Column:
    """Split a line into unescaped fields. Most lines have no escape sequences and only need splitting."""
    fields = split(
        expr(r"if(endswith(line, '\r'), substring(line, 1, length(line) - 1), line)"),
        "\t",
    )
    return when(col("line").contains("\\"), transform(fields, unescape)).otherwise(
        fields
    )


def _matches_fast_path(layouts: Sequence[TableLayout]) -> Column:
    """Match nearly all valid lines with one regex per table, which is much faster than per-field validation."""

    def build_field_pattern(field: Field) -> str:
        regex = (
            "|".join(_DOMAINS[field.domain])
            if field.domain
            else get_fast_path_pattern(field.type, field.max_length)
        )
        return rf"(?:{regex}|\\N)" if field.nullable else f"(?:{regex})"

    is_match = when(lit(False), False)
    for layout in layouts:
        line_pattern = (
            r"\A" + r"\t".join(map(build_field_pattern, layout.fields)) + r"\r?\z"
        )
        is_match = is_match.when(
            col("table_name") == layout.name, col("line").rlike(line_pattern)
        )
    return is_match


def _violation_struct(column_name: Column, rule: Column) -> Column:
    return struct(column_name.cast("string").alias("column_name"), rule.alias("rule"))


def _field_violation(value: Column, field: Column, data_types: Sequence[str]) -> Column:
    rule = when(value.isNull(), when(~field["nullable"], "not_null"))
    for data_type in data_types:
        rule = rule.when(
            (field["type"] == data_type) & ~is_parsable_as(value, data_type),
            "bad_value",
        )
    return (
        rule.when(field["max_length"] < length(value), "length")
        .when((field["domain"] == "rating") & ~value.isin(*RATINGS), "rating")
        .when(
            field["domain"].eqNullSafe("year")
            & ~value.try_cast("int").between(FIRST_YEAR, LAST_YEAR),
            "year",
        )
    )


def cast_fields(layout: TableLayout) -> dict[str, Column]:
    """Return expressions that cast each field of a parsed, well-formed line to its declared type."""
    return {
        field.name: parse_value(get("values", position), field.type).alias(field.name)
        for position, field in enumerate(layout.fields)
    }


def to_typed_rows(
    parsed: DataFrame, layout: TableLayout, *passthrough_columns: str
) -> DataFrame:
    """Convert the table's well-formed lines to typed rows, with ``passthrough_columns`` first."""
    well_formed = parsed.where((col("table_name") == layout.name) & ~col("malformed"))
    return well_formed.select(*passthrough_columns, *cast_fields(layout).values())


def to_quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Format rejected lines for quarantine: the raw line, its field count (``fields``) and the ``reason``."""
    return parsed.selectExpr(
        *RAW_LINE_COLUMNS,
        "size(values) AS fields",
        "fault.rule AS reason",
        "fault.column_name",
    )


def with_primary_key(parsed: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Add the first and last primary key fields as ``key_1`` and ``key_2``, plus a ``composite`` flag."""
    key_width = lookup_line_layout(layouts)["key_width"]
    return parsed.withColumns(
        {
            "key_1": get("values", 0).try_cast("bigint"),
            "key_2": get("values", key_width - 1).try_cast("bigint"),
            "composite": key_width > 1,
        }
    )


def classify_lines(lines: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Parse data lines and assign each an ``outcome``: malformed, invalid, duplicate or loaded.

    The first valid line for each primary key is loaded. Lines are parsed once and materialised with
    one partition per table, so reading one table from the result scans only that table's files. They
    are shuffled at most once, and not at all if the duplicate keys can be broadcast.
    """
    keyed = with_primary_key(parse_lines(lines, layouts), layouts).drop(
        "values", "faults"
    )
    keyed = materialise(keyed, partition_by="table_name")
    duplicate_keys = find_primary_key_violations(
        keyed.where("fault IS NULL"),
        PRIMARY_KEY,
        F.min("line_id").alias("first_line_id"),
    )
    outcome = (
        when(col("malformed"), "malformed")
        .when(isnotnull("fault"), "invalid")
        .when(col("line_id") > col("first_line_id"), "duplicate")
        .otherwise("loaded")
    )
    duplicate_keys = materialise(duplicate_keys.drop("rows"))
    classified = (
        keyed.join(duplicate_keys, PRIMARY_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("first_line_id")
    )
    if not fits_broadcast(duplicate_keys):
        classified = materialise(classified, partition_by="table_name")
    return classified.withColumn("values", _parse_field_values())
