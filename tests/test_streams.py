"""Check streams against reference results using shuffled batches: one late, one replayed and one duplicated."""

import os
import random
import shutil
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from reelworks import Tables, Warehouse
from reelworks.functions.temporal import month_label
from reelworks.plans import billing, loads, popularity, views
from reelworks.streaming import ingest, stock, totals, unpaid
from tests.invented import generate_edge_case_tables
from tests.support import rows, table, write_table

ROWS = generate_edge_case_tables(seed=7)
RENTALS = [
    row | {"rental_id": rental_id} for rental_id, row in enumerate(ROWS["rental"], 1)
]
PAYMENTS = [
    row | {"payment_id": payment_id}
    for payment_id, row in enumerate(ROWS["payment"], 1)
]
COPIES = dict(enumerate(ROWS["inventory"], 1))
CUSTOMERS = {row["customer_id"] for row in ROWS["store_customer"]}

INBOXES = {
    "rental_inbox": ("rental", RENTALS),
    "payment_inbox": ("payment", PAYMENTS),
    "feed_inbox": ("rental_feed", ROWS["rental_feed"]),
}
MONTH = timedelta(days=30)


def backdate(path: Path, age: timedelta) -> None:
    os.utime(path, ((datetime.now() - age).timestamp(),) * 2)


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Run a stream that fails after publishing a micro-batch but before the checkpoint commit, forcing a replay."""

    def run(start_query) -> None:
        class FailAfterPublish:
            def __init__(self, warehouse):
                self.update = original_update(warehouse)

            def __enter__(self):
                self.pending = self.update.__enter__()
                self.before = dict(self.pending.notes)
                return self.pending

            def __exit__(self, *exc_info):
                self.update.__exit__(*exc_info)
                if self.pending.notes != self.before:
                    raise ConnectionError("stopped on purpose")

        original_update = Warehouse.update
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(
                Warehouse, "update", lambda warehouse: FailAfterPublish(warehouse)
            )
            start_query().awaitTermination()

    return run


@pytest.fixture
def replay(spark, tmp_path, target, stop_after_publishing):
    def run(job, *inboxes: str, **job_kwargs) -> Warehouse:
        def write_batch(
            batch_index: int, file_stem: str, age: timedelta = timedelta()
        ) -> None:
            for inbox in inboxes:
                table_name, records = INBOXES[inbox]
                shuffled = random.Random(1).sample(records, len(records))
                write_table(
                    tmp_path / inbox / f"{file_stem}.parquet",
                    table_name,
                    shuffled[batch_index::3],
                )
                backdate(tmp_path / inbox / f"{file_stem}.parquet", age)

        def start_query():
            input_dirs = {inbox: str(tmp_path / inbox) for inbox in inboxes}
            return job(
                spark, target=target, files_per_load=1, **input_dirs, **job_kwargs
            )

        write_batch(0, "first")
        start_query().awaitTermination()
        write_batch(1, "late", MONTH)
        write_batch(2, "last")
        write_batch(0, "first again")
        stop_after_publishing(start_query)
        start_query().awaitTermination()
        return Warehouse(spark, target)

    return run


def apply_expected_changes(initial_rentals: list[dict], is_valid) -> list[dict]:
    rentals = {row["rental_id"]: row for row in initial_rentals}
    for change in sorted(
        filter(is_valid, ROWS["rental_feed"]), key=lambda change: change["change_id"]
    ):
        rentals[change["rental_id"]] = {column: change[column] for column in RENTALS[0]}
    return list(rentals.values())


def has_non_null_values(change: dict, columns: str) -> bool:
    return all(change[column] is not None for column in columns.split())


def test_hourly_counts_retract_superseded_changes(awkward, replay):
    rentals = apply_expected_changes(
        [],
        lambda row: has_non_null_values(row, "rental_id rental_date")
        and row["inventory_id"] in COPIES,
    )
    rented, returned = (
        Counter(
            (
                COPIES[row["inventory_id"]]["store_id"],
                row[time_col].replace(minute=0, second=0, microsecond=0),
            )
            for row in rentals
            if row[time_col]
        )
        for time_col in ("rental_date", "return_date")
    )
    counts_df = replay(totals.hourly_rentals_stream, "feed_inbox", source=awkward).read(
        totals.HOURLY_COUNTS
    )
    assert rows(counts_df) == sorted(
        (*key, rented[key], returned[key]) for key in rented | returned
    )


def test_streaming_top_films_match_batch_before_and_after_increasing_k(
    spark, awkward, replay, tmp_path, target
):
    tables = Tables(spark, awkward)
    monthly_tables = tables.replace(
        rental=tables.rental.withColumn("yearmonth", month_label("rental_date"))
    )
    counts_df = popularity.count_rentals_by_title(monthly_tables, "yearmonth")
    warehouse = replay(totals.top_films_stream, "rental_inbox", source=awkward, k=2)
    for k in (2, 3):
        totals.top_films_stream(
            spark, awkward, tmp_path / "rental_inbox", target, k=k
        ).awaitTermination()
        actual_df = warehouse.read(totals.TOP_FILMS)
        assert rows(actual_df) == rows(
            popularity.rank_top_titles(counts_df, k, "yearmonth"), *actual_df.columns
        )


def test_daily_sales_sum_to_store_totals(spark, awkward, replay):
    daily_df = replay(
        totals.sales_by_store_stream, "payment_inbox", source=awkward
    ).read(totals.DAILY_SALES)
    expected = rows(
        views.sales_by_store(spark, awkward), "store_id", "store", "total_sales"
    )
    assert (
        rows(daily_df.groupBy("store_id", "store").agg(F.sum("total_sales")))
        == expected
    )
    assert (
        daily_df.count()
        == daily_df.select("store_id", "payment_day").distinct().count()
    )


def test_streaming_balances_match_latest_statements(spark, awkward, replay):
    warehouse = replay(
        totals.customer_balance_stream, "rental_inbox", "payment_inbox", source=awkward
    )
    statements_by_customer = billing.month_end_balances(spark, awkward).groupBy(
        "customer_id"
    )
    expected_df = statements_by_customer.agg(
        F.sum("charges"), F.sum("payments"), max_by("balance", "month_end")
    )
    assert rows(warehouse.read(totals.BALANCES)) == rows(expected_df)


def test_stock_reflects_latest_change_per_rental(awkward, replay):
    rentals = apply_expected_changes(
        RENTALS,
        lambda row: has_non_null_values(
            row, "rental_id rental_date inventory_id customer_id"
        ),
    )
    rentals.sort(key=lambda row: (row["rental_date"], row["rental_id"]))
    expected = []
    for copy_id in COPIES:
        renters = [
            row["customer_id"]
            for row in rentals
            if row["inventory_id"] == copy_id and not row["return_date"]
        ]
        expected.append(
            (copy_id, not renters, len(renters), renters[-1] if renters else None)
        )
    assert (
        rows(replay(stock.stock_stream, "feed_inbox", source=awkward).read(stock.STOCK))
        == expected
    )


def test_unpaid_rentals_are_independent_of_arrival_order(replay):
    week = timedelta(days=7)
    dates = {row["rental_id"]: row["rental_date"] for row in RENTALS}
    paid_ids = {
        row["rental_id"]
        for row in PAYMENTS
        if row["rental_id"] in dates and float(row["amount"]) > 0
        if abs(row["payment_date"] - dates[row["rental_id"]]) <= week
    }
    expected = [
        (key, date)
        for key, date in dates.items()
        if key not in paid_ids and date < max(dates.values()) - week
    ]
    flagged_df = replay(
        unpaid.unpaid_rentals_stream, "rental_inbox", "payment_inbox"
    ).read(unpaid.FLAGGED)
    assert rows(flagged_df, "rental_id", "rental_date") == expected


def test_running_stream_flags_unpaid_rental_and_clears_flag_on_payment(
    spark, tmp_path: Path, target
):
    rental_dir = tmp_path / "rentals"
    payment_dir = tmp_path / "payments"
    write_table(
        rental_dir / "0.parquet",
        "rental",
        table("rental_id rental_date", (1, "2005-03-01")),
    )
    payment_dir.mkdir()
    query = unpaid.unpaid_rentals_stream(
        spark, rental_dir, payment_dir, target, every="100 milliseconds"
    )

    def ingest_and_get_flags(
        inbox: Path, table_name: str, records: list[dict]
    ) -> list[tuple]:
        staging_path = tmp_path / "draft.parquet"
        write_table(staging_path, table_name, records)
        staging_path.rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
        return rows(Warehouse(spark, target).read(unpaid.FLAGGED), "rental_id")

    try:
        assert (
            ingest_and_get_flags(
                rental_dir, "rental", table("rental_id rental_date", (2, "2005-03-08"))
            )
            == []
        )
        assert ingest_and_get_flags(
            rental_dir, "rental", table("rental_id rental_date", (3, "2005-03-09"))
        ) == [(1,)]
        assert (
            ingest_and_get_flags(
                payment_dir,
                "payment",
                table("rental_id payment_date", (1, "2005-03-08")),
            )
            == []
        )
    finally:
        query.stop()


def test_each_text_file_is_ingested_exactly_once(
    spark, tmp_path, target, stop_after_publishing
):
    def make_line(rental_id: int) -> str:
        return f"{rental_id}\t2005-01-01 00:00:00\t1\t1\t\\N\t1\t2005-01-01 00:00:00"

    def start_query():
        return ingest.export_files_stream(spark, inbox, target, files_per_load=1)

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The short line is intentionally malformed.
    (inbox / "a.dat").write_bytes(
        "\r\n".join(
            [make_line(1), make_line(1), "2\tshort", "\\.", make_line(3)]
        ).encode()
    )
    start_query().awaitTermination()
    (inbox / "b.dat").write_text(make_line(4))
    backdate(inbox / "b.dat", MONTH)
    stop_after_publishing(start_query)
    start_query().awaitTermination()
    snapshot = Warehouse(spark, target).snapshot()
    assert rows(snapshot.read("rental_from_files"), "file_name", "rental_id") == [
        ("a.dat", 1)
    ] * 2 + [("b.dat", 4)]
    assert rows(snapshot.read("rental_from_files_quarantine"), "line", "reason") == [
        ("2\tshort\r", "field_count")
    ]


def test_stream_rejects_missing_or_mismatched_checkpoint(spark, tmp_path, target):
    inbox = tmp_path / "inbox"
    target_copy = tmp_path / "copy"
    inbox.mkdir()
    (inbox / "a.dat").write_text("made up")
    ingest.export_files_stream(spark, inbox, target).awaitTermination()

    shutil.copytree(target, target_copy, ignore=shutil.ignore_patterns("_streams"))
    with pytest.raises(RuntimeError, match="lost or replaced"):
        ingest.export_files_stream(spark, inbox, str(target_copy))
    (target_copy / "_streams" / "rental_from_files").mkdir(parents=True)
    (target_copy / "_streams" / "rental_from_files" / "metadata").write_text(
        '{"id": "that of another stream"}'
    )
    with pytest.raises(RuntimeError, match="lost or replaced"):
        ingest.export_files_stream(spark, inbox, str(target_copy))
