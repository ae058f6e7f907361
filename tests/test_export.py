"""Tests for reading the text export. All input lines, including the corrupt ones, are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from reelworks import Tables
from reelworks.sources.export import filter_data_lines, parse_lines, read_export_files
from reelworks.sources.layouts import DATABASE_LAYOUTS, LAYOUTS, Field, TableLayout
from tests.support import make_export_rows, in_order, rows, settings, table

TIMESTAMP_TEXT = "2006-02-15 09:00:00"

CORRUPT_EXPORT = make_export_rows(
    country=[
        f"1\t\\N\t{TIMESTAMP_TEXT}",
        f"01\tFirst\t{TIMESTAMP_TEXT}\r",
        "2\tCut short",
        "3\tBad date\t2006-02-30 09:00:00",
        "\\.\r",
        f"4\tAfter the end\t{TIMESTAMP_TEXT}",
    ],
    country_2=[f"1\tSecond\t{TIMESTAMP_TEXT}", f"7\tOther\t{TIMESTAMP_TEXT}"],
    city=[f"1\tHoused\t1\t{TIMESTAMP_TEXT}", f"2\tOrphan\t4\t{TIMESTAMP_TEXT}"],
    store=[f"1\t5\t9\t{TIMESTAMP_TEXT}", f"2\t05\t9\t{TIMESTAMP_TEXT}"],
)


def test_layouts_declare_fifteen_tables_and_eighteen_foreign_keys():
    assert len(DATABASE_LAYOUTS) == 15
    assert (
        sum(
            field.parent is not None
            for layout in DATABASE_LAYOUTS
            for field in layout.fields
        )
        == 18
    )


def test_parses_all_valid_dates_and_rejects_invalid_dates(spark, make):
    date_strings = [
        f"{year}-{month:02}-{day:02}"
        for year in (2004, 2005)
        for month in range(14)
        for day in range(33)
    ]
    lines_df = Tables(
        spark, make(dump_line=make_export_rows(probe=date_strings))
    ).dump_line
    valid_df = parse_lines(
        lines_df, [TableLayout("probe", (Field("value", "date"),))]
    ).where("NOT malformed")
    assert (
        len({date.fromisoformat(text) for (text,) in rows(valid_df, "line")})
        == 366 + 365
    )


def test_end_marker_terminates_file_regardless_of_table_name(spark, make):
    lines = table(
        "file_name table_name line",
        ("f", "staff", "kept"),
        ("f", "city", "\\."),
        ("f", "staff", "too late"),
    )
    parsed_df = parse_lines(
        Tables(spark, make(dump_line=lines)).dump_line, [LAYOUTS["staff"]]
    )
    assert rows(parsed_df, "line") == [("kept",)]


def test_preserves_line_order_when_file_is_split_across_tasks(spark, tmp_path):
    lines = [f"{number}\tin\rside\r" for number in range(3000)]
    (tmp_path / "film_actor_01.a b+c").write_bytes(
        "\n".join([*lines[:2500], "\\.\r", *lines[2500:]]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_export_files(spark, str(tmp_path))
    assert lines_df.select("line_id.block").distinct().count() > 5
    assert rows(lines_df.select("file_name", "table_name").distinct()) == [
        ("film_actor_01.a b+c", "film_actor")
    ]
    assert in_order(
        filter_data_lines(lines_df).orderBy(col("line_id")).select("line")
    ) == [(line,) for line in lines[:2500]]
