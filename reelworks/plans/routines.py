"""SQL UDFs for stock, balance and rewards queries.

Spark inlines SQL UDFs and rewrites them as joins, so calling one on every row of a table costs a
single aggregation rather than a lookup per row. The exception is a balance with a different cutoff
in every row, which joins each cutoff to all of the account's entries. For balances over time, use
``billing.customer_ledger``.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from reelworks.functions.money import MONEY_TYPE
from reelworks.functions.temporal import HISTORY_END, TimestampLike
from reelworks.plans.billing import account_entries
from reelworks.plans.rewards import MONTHS_BACK
from reelworks.plans.stock import (
    get_checked_out_copies,
    film_in_stock,
    film_not_in_stock,
)
from reelworks.plans.views import VIEWS
from reelworks.sources.tables import SCHEMAS, Source, open_tables
from reelworks.sources.warehouse import Warehouse

SQL_FUNCTIONS = (
    """inventory_in_stock(p_inventory_id BIGINT) RETURNS BOOLEAN
    COMMENT 'Whether the copy is on the shelf; true for an unknown copy'
    RETURN NOT EXISTS (SELECT 1 FROM copies_on_loan WHERE inventory_id = p_inventory_id)""",
    """inventory_held_by_customer(p_inventory_id BIGINT) RETURNS BIGINT
    COMMENT 'The customer of the latest open rental of the copy, or null'
    RETURN SELECT max(customer_id) FROM copy_holders WHERE inventory_id = p_inventory_id""",
    """inventory_held_since(p_inventory_id BIGINT) RETURNS TIMESTAMP_NTZ
    COMMENT 'When the latest open rental of the copy began, or null'
    RETURN SELECT max(rental_date) FROM copy_holders WHERE inventory_id = p_inventory_id""",
    """month_end(p_time TIMESTAMP_NTZ) RETURNS DATE
    COMMENT 'The last date of the month'
    RETURN last_day(CAST(p_time AS DATE))""",
    # Adding 0 keeps the customer predicate in the same join as the cutoff predicate. Spark would
    # otherwise compare every distinct cutoff with the entries of all customers.
    f"""get_customer_balance(p_customer_id BIGINT, p_cutoff TIMESTAMP_NTZ) RETURNS {MONEY_TYPE}
    COMMENT 'Fees less payments up to and including the cut-off; null for an unknown customer'
    RETURN if(
        EXISTS (SELECT 1 FROM store_customer WHERE customer_id = p_customer_id),
        coalesce((
            SELECT sum(amount) FROM account_entries WHERE customer_id + 0 = p_customer_id AND entry_time <= p_cutoff
        ), 0),
        NULL)""",
    f"""get_customer_balances(p_cutoff TIMESTAMP_NTZ) RETURNS TABLE (customer_id BIGINT, balance {MONEY_TYPE})
    COMMENT 'The balance of every known customer at one cut-off'
    RETURN SELECT customer_id, coalesce(owed, 0)
    FROM store_customer LEFT JOIN (
        SELECT customer_id, sum(amount) AS owed FROM account_entries WHERE entry_time <= p_cutoff GROUP BY customer_id
    ) USING (customer_id)""",
    """film_in_stock(p_film_id BIGINT, p_store_id BIGINT) RETURNS TABLE (inventory_id BIGINT)
    COMMENT 'The copies of the film that are on the shelf of the store'
    RETURN SELECT inventory_id FROM copies_on_shelf WHERE film_id = p_film_id AND store_id = p_store_id""",
    """film_not_in_stock(p_film_id BIGINT, p_store_id BIGINT) RETURNS TABLE (inventory_id BIGINT)
    COMMENT 'The copies of the film that the store has out on loan'
    RETURN SELECT inventory_id FROM copies_on_loan WHERE film_id = p_film_id AND store_id = p_store_id""",
    f"""rewards_report(p_min_payments INT, p_min_amount {MONEY_TYPE}, p_report_date DATE DEFAULT current_date())
    RETURNS TABLE
    COMMENT 'The customers above both thresholds in the month three months before the report date'
    RETURN SELECT * FROM store_customer LEFT SEMI JOIN (
        SELECT customer_id FROM payment
        WHERE payment_date >= add_months(trunc(p_report_date, 'month'), {-MONTHS_BACK})
          AND payment_date < add_months(trunc(p_report_date, 'month'), {1 - MONTHS_BACK})
        GROUP BY customer_id
        HAVING count(*) > p_min_payments AND sum(amount) > p_min_amount
    ) USING (customer_id)
    WHERE assert_true(p_min_payments > 0 AND p_min_amount > 0, 'reward thresholds must be above zero') IS NULL""",
)

_COPIES_OUT_REPORT = """
WITH held AS (
    SELECT inventory_id, film_id, store_id,
           inventory_held_by_customer(inventory_id) AS customer_id,
           month_end(inventory_held_since(inventory_id)) AS month_end,
           (SELECT count(*) FROM film_in_stock(inventory.film_id, inventory.store_id)) AS copies_in_stock
    FROM inventory
    WHERE NOT inventory_in_stock(inventory_id)
)
SELECT inventory_id, film_id, store_id, customer_id, month_end, copies_in_stock, balance AS holder_balance
FROM held LEFT JOIN get_customer_balances(CAST(:cutoff AS TIMESTAMP_NTZ)) AS balances USING (customer_id)
"""


def register_functions(spark: SparkSession, source: Source) -> None:
    """Register ``SQL_FUNCTIONS`` and the temporary views they depend on in this session."""
    tables = open_tables(spark, source)
    views = {
        "inventory": tables.inventory,
        "payment": tables.payment,
        "store_customer": tables.store_customer,
        "account_entries": account_entries(tables),
        "copies_on_loan": film_not_in_stock(spark, tables),
        "copies_on_shelf": film_in_stock(spark, tables),
        "copy_holders": get_checked_out_copies(tables.rental),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def sql(
    spark: SparkSession, source: Source, query: str, published: str | None = None
) -> DataFrame:
    """Run a SQL query against the typed tables, reporting views and SQL UDFs.

    Tables at the ``published`` location can also be queried and take precedence on name conflicts. Only
    objects named in the query are loaded, so the source does not need to contain the other tables.
    """
    tables = open_tables(spark, source)
    query_tokens = set(re.findall(r"\w+", query.lower()))
    for name in query_tokens & SCHEMAS.keys():
        tables[name].createOrReplaceTempView(name)
    for view in VIEWS:
        if view.__name__ in query_tokens:
            view(spark, tables)
    if any(
        definition.partition("(")[0] in query_tokens for definition in SQL_FUNCTIONS
    ):
        register_functions(spark, tables)
    if published:
        snapshot = Warehouse(spark, published).snapshot()
        for name in query_tokens & set(snapshot):
            snapshot.read(name).createOrReplaceTempView(name)
    return spark.sql(query)


def copies_out_report(
    spark: SparkSession, source: Source, cutoff: TimestampLike = HISTORY_END
) -> DataFrame:
    """Return each checked-out copy with its customer, their balance and the remaining stock, using the SQL UDFs."""
    register_functions(spark, source)
    return spark.sql(_COPIES_OUT_REPORT, args={"cutoff": str(cutoff)})
