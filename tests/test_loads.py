"""Tests for merging hourly incremental loads across successive runs."""

from datetime import datetime

import pytest

from reelworks import Warehouse
from reelworks.operators.constraints import ConstraintViolation
from reelworks.plans import loads
from reelworks.plans.loads_sql import MERGED_RENTALS
from tests.support import assert_matches_sql, rows, table


@pytest.fixture
def with_feed(make):
    """Return a factory for sources with two existing rentals, dated March 1 and 2, and a change feed.

    Each change is a (change_id, rental_id, day, customer_id) tuple.
    """

    def make_source(*changes) -> str:
        feed_rows = [
            (change, rental, f"2006-03-0{day}", customer)
            for change, rental, day, customer in changes
        ]
        return make(
            inventory=[{}],
            store_customer=[{}],
            rental=table("rental_date", "2006-03-01", "2006-03-02"),
            rental_feed=table(
                "change_id rental_id rental_date customer_id", *feed_rows
            ),
        )

    return make_source


def collect_rental_days(df) -> list[tuple]:
    return [
        (key, timestamp.day, action)
        for key, timestamp, action in rows(df, "rental_id", "rental_date", "action")
    ]


def test_ids_continue_after_rejected_changes_and_duplicate_rentals_are_quarantined(
    spark, with_feed, target
):
    source = with_feed(
        (1, 1, 3, 1),
        (1, 1, 3, 1),
        (2, 50, 4, 99),
        (3, None, 2, 1),
        (4, None, 1, 1),
        (5, None, 1, 1),
    )
    merged_df = loads.hourly_rental_load(spark, source, target)
    assert collect_rental_days(merged_df) == [
        (1, 3, "updated"),
        (2, 2, "kept"),
        (52, 1, "inserted"),
    ]
    quarantine_df = Warehouse(spark, target).read(loads.QUARANTINE)
    assert rows(quarantine_df.select("change_id", "rental_date", "faults.rule")) == [
        (2, datetime(2006, 3, 4), ["foreign_key"]),
        (3, datetime(2006, 3, 2), ["repeated_loan"]),
        (5, datetime(2006, 3, 1), ["repeated_loan"]),
    ]


def test_subsequent_load_ignores_stale_and_redelivered_changes(
    spark, with_feed, target
):
    loads.hourly_rental_load(spark, with_feed((5, 1, 5, 1), (6, None, 6, 1)), target)
    loads.hourly_rental_load(spark, with_feed((4, 1, 4, 1), (7, 3, 7, 1)), target)
    merged_df = loads.hourly_rental_load(
        spark, with_feed((6, None, 6, 1), (8, None, 8, 1)), target
    )
    assert collect_rental_days(merged_df) == [
        (1, 5, "updated"),
        (2, 2, "kept"),
        (3, 7, "updated"),
        (4, 8, "inserted"),
    ]


def test_merge_is_idempotent(spark, awkward, target):
    loads.hourly_rental_load(spark, awkward, target)
    first_snapshot = Warehouse(spark, target).snapshot()
    assert_matches_sql(
        loads.hourly_rental_load(spark, awkward, target), MERGED_RENTALS, awkward
    )
    second_snapshot = Warehouse(spark, target).snapshot()
    assert second_snapshot.notes == first_snapshot.notes
    for name in (loads.QUARANTINE, loads.KEY_VIOLATIONS):
        assert rows(second_snapshot.read(name).drop("faults")) == rows(
            first_snapshot.read(name).drop("faults")
        )


@pytest.mark.usefixtures("distributed")
def test_key_violation_from_update_is_reported_until_resolved(spark, with_feed, target):
    def load_and_get_violations(*changes) -> list[tuple]:
        loads.hourly_rental_load(spark, with_feed(*changes), target)
        return rows(Warehouse(spark, target).read(loads.KEY_VIOLATIONS), "rental_id")

    with pytest.raises(ConstraintViolation):
        loads.hourly_rental_load(spark, with_feed((1, 1, 2, 1)), target, strict=True)
    assert load_and_get_violations() == []
    assert load_and_get_violations((1, 1, 2, 1)) == [(1,), (2,)]
    assert load_and_get_violations((2, 9, 9, 1)) == [(1,), (2,)]
    assert load_and_get_violations((3, 1, 1, 1)) == []
