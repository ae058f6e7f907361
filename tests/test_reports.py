"""Test report edge cases and arguments against manually computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from reelworks import Tables
from reelworks.plans import (
    billing,
    loads,
    popularity,
    rewards,
    routines,
    spend,
    stock,
    views,
)
from tests.support import in_order, rows, table


def test_top_films_period_includes_start_and_excludes_end(spark, make):
    source = make(
        film=table("title", "Twin", "Twin", "Alpha", "Beta", "Loose"),
        film_category=table(
            "film_id name", (1, "Noir"), (2, "Noir"), (3, "Noir"), (4, "Noir")
        ),
        inventory=table("film_id", 1, 2, 3, 4, 5),
        rental=table(
            "inventory_id rental_date",
            *((i, "2001-01-01") for i in range(1, 7)),
            (4, "2001-02-01"),
        ),
    )
    result = popularity.top_films_by_category(
        spark, source, date(2001, 1, 1), "2001-02-01", k=2
    )
    assert in_order(result) == [
        ("Noir", "Twin", 2),
        ("Noir", "Alpha", 1),
        (None, "Loose", 1),
        (None, None, 1),
    ]


@pytest.mark.parametrize(
    ("amounts", "bounds", "means"),
    [
        ([1, 2, 3, 4, 5, 6, 7, 8, 9, 100, 200], (0.1, 0.9), [6.0]),
        ([1, 2, 3, 4, 5, 6, 7, 8, 9, 100, 200], (0.0, 0.2), [100.0]),
        ([5, 5, 5], (0.1, 0.9), []),
        ([1, 2], (0.1, 0.9), []),
    ],
)
def test_trimming_uses_exclusive_bounds_and_keeps_ties_together(
    spark, make, amounts, bounds, means
):
    source = make(rental=[{}], payment=table("customer_id amount", *enumerate(amounts)))
    trimmed_df = spend.trimmed_customer_value(
        spark, source, low=bounds[0], high=bounds[1]
    )
    assert rows(trimmed_df) == [(None, "2005-03", mean) for mean in means]


def test_inverted_trim_bounds_are_rejected(spark):
    with pytest.raises(ValueError, match="trim bounds"):
        spend.trimmed_customer_value(spark, Tables(spark), low=0.9, high=0.1)


@pytest.fixture
def shop(make):
    """Copy 1 has two open rentals and a later returned one, copy 2 was returned, and copy 3 was never rented."""
    return make(
        film=table("rental_rate rental_duration", ("2.99", 3)),
        inventory=table("store_id", 1, 1, 2),
        store_customer=[{}, {}, {}],
        rental=table(
            "inventory_id customer_id rental_date return_date",
            (2, 1, "2005-01-01", "2005-01-06 12:00:00"),
            (1, 7, "2005-02-02", None),
            (1, 8, "2005-02-01", None),
            (1, 9, "2005-02-03", "2005-02-04"),
            (99, 9, "2005-02-03", None),
        ),
        payment=table(
            "amount payment_date",
            ("1.00", "2005-01-01"),
            ("30.00", "2005-01-31 23:59:59.5"),
        ),
    )


def test_stock_reports_filter_by_inventory_film_and_store(spark, shop):
    assert rows(stock.inventory_in_stock(spark, shop, [1, 3, 3, 99])) == [
        (1, False),
        (3, True),
        (99, True),
    ]
    assert rows(stock.inventory_held_by_customer(spark, shop, [1, 2])) == [
        (1, 7),
        (2, None),
    ]
    assert rows(stock.film_in_stock(spark, shop, film_id=1, store_id=1)) == [(1, 1, 2)]
    assert rows(stock.film_not_in_stock(spark, shop, store_id=2)) == []


def test_balance_charges_whole_late_days_and_includes_cutoff(spark, shop):
    balance_df = billing.get_customer_balance(spark, shop, "2005-01-01", customer_id=1)
    assert rows(balance_df) == [(1, Decimal("2.99"), 2, 1, Decimal("3.99"))]


def test_rental_starting_at_previous_return_time_does_not_overlap(spark, make):
    intervals = [(1, 9), (2, 3), (3, 20), (9, 10), (12, 11), (12, 13)]
    rentals = table(
        "rental_date return_date",
        *((f"2005-01-{a:02}", f"2005-01-{b:02}") for a, b in intervals),
    )
    overlaps_df = stock.overlapping_rentals(spark, make(rental=rentals))
    assert rows(overlaps_df.drop("inventory_id")) == [
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 3),
        (5, 1, 3),
        (6, 1, 3),
    ]


def test_stockouts_merge_adjacent_intervals_and_drop_zero_length_intervals(spark, make):
    intervals = [(1, 1, 3), (1, 3, 5), (1, 2, 4), (2, 2, 6), (1, 6, 8)]
    rentals = [
        (inventory_id, f"2005-01-0{a}", f"2005-01-0{b}")
        for inventory_id, a, b in intervals
    ]
    source = make(
        inventory=[{}, {}],
        rental=table("inventory_id rental_date return_date", *reversed(rentals)),
    )
    assert rows(stock.film_stockouts(spark, source)) == [(1, 1, 2, 1, 3 * 86400.0)]


def test_reward_thresholds_are_exclusive_and_month_includes_last_day(spark, shop):
    def count_rewarded(min_payments, min_amount):
        return rewards.rewards_report(
            spark, shop, min_payments, Decimal(min_amount), "2005-04-30"
        ).count()

    assert [
        count_rewarded(1, "30.99"),
        count_rewarded(2, "30.99"),
        count_rewarded(1, "31.00"),
    ] == [1, 0, 0]


def test_report_date_defaults_to_today(spark, make):
    three_months_ago = date.today().replace(day=15) - timedelta(days=91)
    source = make(
        store_customer=[{}],
        payment=table("amount payment_date", *[("9.00", three_months_ago)] * 4),
    )
    assert rewards.rewards_report(spark, source).count() == 1


@pytest.mark.parametrize("thresholds", [(0, 1), (1, 0), (-1, 1), (1, -1)])
def test_non_positive_thresholds_are_rejected_before_reading(spark, thresholds):
    with pytest.raises(ValueError, match="above zero"):
        rewards.rewards_report(spark, Tables(spark), *thresholds)


def test_registered_functions_are_callable_from_sql(spark, shop):
    routines.register_functions(spark, shop)
    scalars_df = spark.sql(
        """SELECT inventory_in_stock(1), inventory_in_stock(99), inventory_held_by_customer(1),
        month_end(inventory_held_since(1)), month_end(NULL), get_customer_balance(1, '2005-01-01'),
        get_customer_balance(2, '2005-01-01'), get_customer_balance(7, '2006-01-01')"""
    )
    assert rows(scalars_df) == [
        (False, True, 7, date(2005, 2, 28), None, Decimal("3.99"), 0, None)
    ]
    balances_df = spark.sql(
        "SELECT payment_id, get_customer_balance(customer_id, payment_date) FROM payment"
    )
    assert rows(balances_df) == [(1, Decimal("3.99")), (2, Decimal("-26.01"))]
    assert rows(spark.sql("SELECT * FROM film_in_stock(1, 1)")) == [(2,)]
    assert rows(spark.sql("SELECT * FROM film_not_in_stock(1, 1)")) == [(1,)]
    assert rows(
        spark.sql("SELECT customer_id FROM rewards_report(1, 5, DATE '2005-04-01')")
    ) == [(1,)]
    assert rows(spark.sql("SELECT customer_id FROM rewards_report(1, 5)")) == []
    with pytest.raises(PySparkException, match="above zero"):
        spark.sql("SELECT * FROM rewards_report(0, 5, DATE '2005-04-01')").collect()


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.__name__)
def test_each_view_is_registered_under_its_name(spark, awkward, view):
    result = view(spark, awkward)
    view_df = spark.table(view.__name__)
    assert view_df.columns == [
        column.replace("zip_code", "zip code") for column in result.columns
    ]
    assert rows(view_df) == rows(result)


def test_actor_lists_repeat_for_duplicate_category_names(spark, make):
    source = make(
        film=[{}, {}],
        film_category=table("film_id category_id", (1, 1), (1, 2), (2, 1)),
        actor=table("first_name last_name", ("mARY ann", "LEE"), ("Zed", "o")),
        film_actor=table("actor_id", 1, 2),
    )
    assert rows(views.film_list(spark, source), "actors") == [
        ("Zed o, Zed o, mARY ann LEE, mARY ann LEE",)
    ]
    formatted_df = views.nicer_but_slower_film_list(spark, source)
    assert rows(formatted_df, "actors") == [("Mary annLee, Mary annLee, ZedO, ZedO",)]


def test_string_aggregation_skips_nulls_but_keeps_empty_strings(spark, make):
    customers = table(
        "address_id email", (1, "b"), (1, None), (1, ""), (1, "b"), (2, None)
    )
    emails_df = views.household_emails(spark, make(store_customer=customers))
    assert rows(emails_df) == [(1, 4, ", b, b", ", b"), (2, 1, None, None)]


def test_new_rental_at_or_before_watermark_counts_as_missed(spark, make):
    hour_1 = datetime(2006, 3, 1, 1)
    hour_2 = datetime(2006, 3, 1, 2)
    feed = table(
        "change_id load_hour rental_id rental_date",
        (1, hour_1, 2, "2006-02-28"),
        (2, hour_1, 3, "2006-03-01"),
        (2, hour_1, 3, "2006-03-01"),
        (3, hour_2, 4, "2006-02-28 12:00:00"),
        (4, hour_2, 1, "2006-02-28"),
    )
    audit_df = loads.load_order_audit(
        spark, make(rental=table("rental_date", "2006-02-28"), rental_feed=feed)
    )
    assert rows(audit_df) == [
        (hour_1, 3, 2, 2, datetime(2006, 2, 28), 1),
        (hour_2, 2, 2, 1, datetime(2006, 3, 1), 1),
    ]


def test_payments_settle_oldest_charges_first(spark, make):
    rentals = [
        (1, "2005-01-01"),
        (1, "2006-01-15"),
        (1, "2006-02-20"),
        (2, "2006-02-20"),
    ]
    source = make(
        film=table("rental_rate", "5.00"),
        inventory=[{}],
        rental=table(
            "customer_id rental_date return_date",
            *((*rental, None) for rental in rentals),
        ),
        payment=table("customer_id amount", (1, "7.00"), (2, "5.00")),
    )
    assert rows(billing.receivables_ageing(spark, source)) == [(1, 8, 5, 3, 0, 0)]


def test_utilisation_merges_overlapping_rentals_and_clips_to_period(spark, make):
    intervals = [
        ("2004-12-25", "2005-01-03"),
        ("2005-01-02", "2005-01-04"),
        ("2005-01-09", None),
    ]
    rentals = table("rental_date return_date", *intervals)
    utilisation_df = stock.copy_utilisation(
        spark, make(inventory=[{}, {}], rental=rentals), "2005-01-01", "2005-01-11"
    )
    assert rows(utilisation_df) == [(1, 1, 2, 1, 0.25)]
