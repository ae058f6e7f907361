"""Test the state of warehouse tables after bulk maintenance operations."""

from datetime import date, datetime, timedelta

import pytest

from reelworks import Tables, Warehouse
from reelworks.functions.temporal import timestamp_literal
from reelworks.operators.constraints import ConstraintViolation
from reelworks.plans import maintenance
from tests.support import rows, table

OLD = datetime(2005, 3, 1)
NOW = datetime(2007, 1, 1)


@pytest.fixture
def customers(make):
    """Customer 2 was created first. Customer 1 has a rental, 2 has payments, and 3 and 4 have neither."""
    return make(
        store_customer=table(
            "create_date activebool",
            ("2004-02-01", False),
            ("2004-01-01", False),
            ("2004-03-01", False),
            ("2004-03-01", True),
        ),
        inventory=[{}],
        rental=table("customer_id rental_date", (1, "2005-09-01"), (9, "2005-01-01")),
        payment=table("customer_id payment_date", (2, "2005-01-01"), (2, "2005-01-02")),
    )


def test_renumbering_swaps_overlapping_ids_and_sets_last_update_on_changed_rows(
    spark, customers, target
):
    maintenance.renumber_customers(spark, customers, target, NOW)
    snapshot = Warehouse(spark, target).snapshot(version=1)
    assert rows(
        snapshot.read("store_customer"), "customer_id", "create_date", "last_update"
    )[:2] == [
        (1, date(2004, 1, 1), NOW),
        (2, date(2004, 2, 1), NOW),
    ]
    assert rows(snapshot.read("rental"), "rental_id", "customer_id", "last_update") == [
        (1, 2, NOW),
        (2, 9, OLD),
    ]
    assert rows(snapshot.read("payment"), "customer_id") == [(1,), (1,)]


@pytest.mark.parametrize("pairs", ["(1, 7), (1, 8)", "(1, 7), (2, 7)", "(1, 2)"])
def test_remap_with_duplicate_keys_commits_nothing(spark, customers, target, pairs):
    key_map = spark.sql(f"SELECT * FROM VALUES {pairs} AS t(old_id, new_id)")
    with pytest.raises(ConstraintViolation), Warehouse(
        spark, target
    ).update() as update:
        maintenance.remap_ids(
            update,
            Tables(spark, customers),
            "store_customer",
            key_map,
            timestamp_literal(NOW),
        )
    assert Warehouse(spark, target).version() == 0


def test_only_unreferenced_customers_are_deleted(spark, customers, target):
    result = maintenance.delete_deactivated_customers(spark, customers, target)
    assert rows(result) == [
        (1, 1, 0, "refused"),
        (2, 0, 2, "refused"),
        (3, 0, 0, "deleted"),
    ]
    assert rows(Warehouse(spark, target).read("store_customer"), "customer_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_film_id_remap_cascades_to_all_referencing_tables(spark, make, target):
    source = make(
        film=[{}], inventory=table("film_id", 1, 2), film_actor=[{}], film_category=[{}]
    )
    key_map = spark.sql(
        "SELECT * FROM VALUES (1L, 50L), (2L, 60L) AS t(old_id, new_id)"
    )
    with Warehouse(spark, target).update() as update:
        maintenance.remap_ids(
            update, Tables(spark, source), "film", key_map, timestamp_literal(NOW)
        )
    for name in ("film", "film_actor", "film_category"):
        assert rows(update.read(name), "film_id", "last_update") == [(50, NOW)]
    assert rows(update.read("inventory"), "film_id", "last_update") == [
        (2, OLD),
        (50, NOW),
    ]


def test_any_foreign_key_reference_blocks_delete(spark, make, target):
    source = make(
        address=[{}] * 4,
        store=[{}],
        store_customer=table("address_id", 2, 2),
        payment=[{}, {}],
    )
    result = maintenance.delete_rows(spark, source, "address", [1, 2, 3, 99], target)
    assert rows(result) == [
        (1, 0, 1, "refused"),
        (2, 2, 0, "refused"),
        (3, 0, 0, "deleted"),
    ]
    assert rows(Warehouse(spark, target).read("address"), "address_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert rows(maintenance.delete_rows(spark, source, "payment", [2], target)) == [
        (2, "deleted")
    ]
    with pytest.raises(ValueError, match="id of its own"):
        maintenance.delete_rows(spark, source, "film_actor", [1], target)


def test_updated_rows_share_one_current_timestamp(spark, customers):
    updated_df = maintenance.deactivate_lapsed_customers(spark, customers)
    (_, updated_at), unchanged_row = rows(
        updated_df.select("active", "last_update").distinct()
    )
    assert unchanged_row == (1, OLD)
    assert abs(updated_at - datetime.now()) < timedelta(days=1)


def test_saved_table_is_overwritten_only_on_rebuild(spark, customers, target):
    pre_cutoff_tables = Tables(spark, customers).rented_before("2005-07-01")
    assert (
        maintenance.save_watched_films(
            spark, pre_cutoff_tables, target, rebuild=True
        ).count()
        == 1
    )
    assert maintenance.save_watched_films(spark, customers, target).count() == 1
    assert (
        maintenance.save_watched_films(spark, customers, target, rebuild=True).count()
        == 2
    )


def test_overlapping_daily_takings_append_is_rejected_atomically(
    spark, customers, target
):
    maintenance.append_daily_takings(spark, customers, target, end="2005-01-02")
    with pytest.raises(ConstraintViolation, match="daily_takings"):
        maintenance.append_daily_takings(spark, customers, target)
    result = maintenance.append_daily_takings(
        spark, customers, target, start="2005-01-02"
    )
    assert rows(result) == [
        (date(2005, 1, 1), 1, 1, 1.0),
        (date(2005, 1, 2), 1, 1, 1.0),
    ]
