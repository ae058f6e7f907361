"""Date and time expressions. All timestamps are timezone-naive and independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    extract,
    hour,
    last_day,
    lit,
    make_dt_interval,
)

TimestampLike = str | date | datetime

SECONDS_PER_DAY = 86_400

# Cutover from historical data to hourly loads.
HISTORY_END = "2006-03-01"


def timestamp_literal(value: TimestampLike | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Comparisons with stored columns are pushed down to the Parquet scan."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def get_run_timestamp(spark: SparkSession, now: TimestampLike | None = None) -> Column:
    """Return a fixed timestamp for the whole run: ``now`` if given, otherwise the session's current local time."""
    return timestamp_literal(now or spark.sql("SELECT localtimestamp()").first()[0])


def in_period(time_col: str, start: TimestampLike, end: TimestampLike) -> Column:
    """Check whether the timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (col(time_col) >= timestamp_literal(start)) & (
        col(time_col) < timestamp_literal(end)
    )


def day_of(time_col: str) -> Column:
    """Return the date part of the timestamp."""
    return col(time_col).cast("date")


def month_end(time_col: str) -> Column:
    """Return the last day of the month, which also serves as a cheap monthly grouping key."""
    return last_day(day_of(time_col))


def month_label(time_col: str) -> Column:
    """Format the month as a string, such as 2005-07."""
    return date_format(day_of(time_col), "yyyy-MM")


def truncate_to_hour(time_col: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which uses the session time zone and shifts times in a DST gap."""
    return day_of(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods elapsed, not calendar days."""
    return extract(lit("DAY"), end - start)
