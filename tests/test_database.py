"""Tests for modifying a restored database and running consecutive jobs on one target. All rows are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from reelworks import Warehouse
from reelworks.plans import inserts, loads, maintenance, references
from tests.support import make_export_rows, rows, table

OLD = datetime(2005, 3, 1)
NOW = datetime(2007, 1, 1)
MAX_BIGINT = 2**63 - 1


def line(*values) -> str:
    return "\t".join(r"\N" if value is None else str(value) for value in values)


LINES = {
    "country": [line(1, "Land", OLD)],
    "city": [line(city_id, "Town", 1, OLD) for city_id in (1, 2)],
    "address": [
        line(key, "Road", None, "", 1 + key // 3, None, "", OLD) for key in (1, 2, 3)
    ],
    "staff": [
        line(key, "Al", "Bo", key**3, None, 1, "t", "al", None, OLD, r"\\x00ff")
        for key in (1, 2)
    ],
    "customer": [
        line(key, 1, "Cy", "Di", None, key + 1, "tf"[key - 1], "2004-01-01", OLD, 1)
        for key in (1, 2)
    ],
    "language": [line(key, "Speech", OLD) for key in (1, 101, MAX_BIGINT)],
    "film": [
        line(key, "Storm", None, None, 1, 3, "1.00", None, "2.00", "G", OLD, None)
        for key in (1, 2)
    ],
    "inventory": [line(1, 1, 1, OLD)],
    "rental": [line(1, OLD, 1, 1, None, 1, OLD)],
}


@pytest.fixture
def dump(make):
    return make(dump_line=make_export_rows(**LINES))


def test_payment_load_is_idempotent_and_preserves_ids(spark, make, target):
    payment_lines = [
        line(payment_id, customer_id, 1, 1, "1.00", OLD)
        for payment_id, customer_id in ((5, 1), (None, 1), (None, 1), (5, 2), (7, 3))
    ]
    for _ in range(2):
        outcomes_df = inserts.checked_payment_load(
            spark,
            make(dump_line=make_export_rows(payment=payment_lines, **LINES)),
            target,
        )
        assert [row[1:3] for row in rows(outcomes_df)] == [
            *(("inserted", payment_id) for payment_id in (5, 8, 9)),
            ("duplicate", 5),
            ("unknown_customer", 7),
        ]
    assert rows(Warehouse(spark, target).read("payment_rejects"), "outcome") == [
        ("duplicate",),
        ("unknown_customer",),
    ]

    accounts_df = inserts.open_staff_accounts(
        spark, make(dump_line=make_export_rows(**LINES)), target, NOW
    )
    assert rows(accounts_df, "customer_id", "outcome", "create_date") == [
        (3, "inserted", date(2007, 1, 1)),
        (None, "unknown_address", None),
    ]
    inserts.checked_payment_load(
        spark,
        make(
            dump_line=make_export_rows(
                payment_2=payment_lines[:2], payment=payment_lines
            )
        ),
        target,
    )
    snapshot = Warehouse(spark, target).snapshot()
    assert rows(snapshot.read("payment"), "payment_id") == [
        (5,),
        (7,),
        (8,),
        (9,),
        (10,),
    ]
    assert rows(snapshot.read("payment_rejects"), "outcome") == [("duplicate",)] * 2
    assert (snapshot.notes["last_id.payment"], snapshot.read("customer").count()) == (
        10,
        3,
    )


def test_purge_deletes_newly_unreferenced_parents_and_is_idempotent(
    spark, dump, target
):
    outcomes_df = references.purge_database(spark, dump, target)
    expected_deleted = [
        ("address", 3),
        ("city", 2),
        ("customer", 2),
        ("film", 2),
        ("language", 101),
        ("language", MAX_BIGINT),
    ]
    assert (
        rows(outcomes_df.where("outcome = 'deleted'"), "table_name", "row_id")
        == expected_deleted
    )
    assert rows(Warehouse(spark, target).read("address"), "address_id") == [(1,), (2,)]
    assert rows(references.purge_database(spark, dump, target)) == rows(
        outcomes_df.where("outcome = 'refused'")
    )
    staff_address_outcome_df = maintenance.delete_rows(
        spark, dump, "address", [1], target
    )
    assert rows(staff_address_outcome_df) == [("address", [1], "refused", 1, "staff")]


def test_rekey_is_idempotent_and_skips_colliding_overflowing_or_restricted_keys(
    spark, dump, target
):
    report = rows(references.rekey_database(spark, dump, target, offset=100, now=NOW))
    assert rows(references.rekey_database(spark, dump, target, offset=100)) == report
    snapshot = Warehouse(spark, target).snapshot()
    assert rows(snapshot.read("language"), "language_id", "last_update") == [
        (1, OLD),
        (201, NOW),
        (MAX_BIGINT, OLD),
    ]
    assert rows(snapshot.read("rental")) == [(101, OLD, 101, 101, None, 1, NOW)]
    assert rows(snapshot.read("staff"), "staff_id", "address_id", "picture") == [
        (1, 101, b"\0\xff"),
        (102, 8, b"\0\xff"),
    ]


def test_loaded_rows_are_not_reported_as_rejects_and_ids_are_not_reused(
    spark, make, target
):
    feed = table(
        "rental_id rental_date customer_id",
        (None, "2006-03-02", 1),
        (2, OLD, 1),
        (3, OLD, 9),
    )
    export_rows = make_export_rows(rental=LINES["rental"] * 2)
    source = make(
        store_customer=[{}],
        inventory=[{}],
        rental=[{}],
        rental_feed=feed,
        dump_line=export_rows,
    )
    assert rows(loads.hourly_rental_load(spark, source, target), "rental_id") == [
        (1,),
        (4,),
    ]
    assert rows(loads.rental_feed_rejects(spark, source, target)) == [
        (3, OLD, "customer_id", "foreign_key")
    ]
    for _ in range(2):
        numbered_df = maintenance.number_export_rentals(spark, source, target)
        assert rows(numbered_df, "line_id", "rental_id") == [(1, 5), (2, 6)]
