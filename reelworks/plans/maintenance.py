"""Bulk table maintenance: ID assignment, updates, key remapping, deletes and appends."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from reelworks.concurrency import run_concurrently
from reelworks.functions.temporal import (
    HISTORY_END,
    TimestampLike,
    get_run_timestamp,
    day_of,
    timestamp_literal,
)
from reelworks.operators.constraints import (
    find_primary_key_violations,
    require_no_violations,
)
from reelworks.operators.mutations import remap_key, update_rows, with_reference_counts
from reelworks.operators.ordered import with_sequential_ids
from reelworks.plans.catalogue import with_current_terms
from reelworks.plans.recommendations import watched_films
from reelworks.plans.references import purge_rows
from reelworks.sources.export import parse_lines, to_typed_rows
from reelworks.sources.layouts import (
    LAYOUTS,
    get_database_layout,
    get_referencing_fields,
)
from reelworks.sources.ledger import Ledger
from reelworks.sources.published import database_name, is_restored
from reelworks.sources.tables import (
    PRIMARY_KEYS,
    SCHEMAS,
    Source,
    Tables,
    get_child_tables,
    id_column,
    open_tables,
)
from reelworks.sources.warehouse import Transaction, publishing

CUSTOMERS = "store_customer"
DAILY_REVENUE = "daily_takings"


def number_export_rentals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign sequential IDs to exported rentals by date and line, starting after the highest rental ID.

    Writes the rows to ``numbered_rentals`` and records the last assigned ID. Returns a mapping from
    each line and its ``source_rental_id`` to the new ``rental_id``. IDs already assigned by loads into
    the target are skipped, and previously numbered lines keep their IDs.
    """
    tables = open_tables(spark, source)
    layout = LAYOUTS["rental"]
    incoming = to_typed_rows(
        parse_lines(tables.dump_line, [layout]), layout, "line_id", "file_name"
    )
    order_by = [asc_nulls_last("rental_date"), "line_id"]
    with publishing(spark, target) as update:
        ledger = Ledger(update, "rental_numbers", "rental")
        requests = ledger.recall(
            incoming.withColumnRenamed("rental_id", "source_rental_id")
        )
        existing_rental_dfs = [
            tables.rental,
            *([update.read("rental")] if "rental" in update else []),
        ]
        newly_assigned = ledger.issue(
            requests.where("issued_id IS NULL"),
            "rental_id",
            order_by,
            *existing_rental_dfs,
        )
        ledger.record(newly_assigned, "rental_id")
        already_assigned = requests.dropna(subset="issued_id").withColumn(
            "rental_id", col("issued_id")
        )
        numbered_rentals = newly_assigned.unionByName(already_assigned).drop(
            "request", "given", "issued_id"
        )
        stored_df = update.replace("numbered_rentals", numbered_rentals, ["rental_id"])
    return stored_df.select("line_id", "source_rental_id", "rental_date", "rental_id")


def deactivate_lapsed_customers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: TimestampLike = "2005-09-01",
    now: TimestampLike | None = None,
) -> DataFrame:
    """Publish the customer table with ``active`` set to 0 for customers with no rentals on or after ``since``.

    Sets ``last_update`` to ``now`` on every matching row, even if it was already inactive.
    """
    tables = open_tables(spark, source)
    recent_renters = (
        tables.rental.where(col("rental_date") >= timestamp_literal(since))
        .select("customer_id")
        .distinct()
    )
    lapsed = tables.store_customer.join(
        recent_renters, "customer_id", "anti"
    ).selectExpr("customer_id", "0 AS active")
    customers = update_rows(
        tables.store_customer, lapsed, "customer_id", get_run_timestamp(spark, now)
    )
    with publishing(spark, target) as update:
        return update.replace(CUSTOMERS, customers, ["customer_id"])


def deactivate_lapsed_customers_at_history_end(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Run ``deactivate_lapsed_customers`` with a fixed timestamp for reproducibility."""
    return deactivate_lapsed_customers(spark, source, now=HISTORY_END)


def remap_ids(
    update: Transaction, tables: Tables, table: str, key_map: DataFrame, now: Column
) -> DataFrame:
    """Rewrite a table and its child tables, replacing each ``old_id`` in ``key_map`` with its ``new_id``.

    The mapping is rejected if it repeats an ID or would produce duplicate primary keys. Entries that
    match existing IDs are written to ``<table>_key_map`` and returned; unmatched entries are ignored.
    Changes also cascade to restored tables that have no typed counterpart.
    """
    id_col = id_column(table)
    matched_keys = key_map.join(
        tables[table].select(col(id_col).alias("old_id")), "old_id", "semi"
    )
    key_map = update.replace(
        f"{table}_key_map", matched_keys.select("old_id", "new_id"), ["old_id"]
    )
    require_no_violations(
        find_primary_key_violations(key_map, ["old_id"]),
        "the rule that a key map lists each id once",
    )

    def rewrite_table(name: str) -> DataFrame:
        df, key_cols = (
            (tables[name], PRIMARY_KEYS[name])
            if name in SCHEMAS
            else (update.read(name), update.key(name))
        )
        return update.replace(
            name,
            with_current_terms(update, name, remap_key(df, id_col, key_map, now)),
            key_cols,
        )

    require_no_violations(
        find_primary_key_violations(rewrite_table(table), [id_col]),
        f"the primary key of {table}",
    )
    restored_children = [
        child
        for child, _ in get_referencing_fields(table)
        if child in update and child not in SCHEMAS
    ]
    run_concurrently(
        update.spark,
        *(
            partial(rewrite_table, child)
            for child in get_child_tables(table) + restored_children
        ),
    )
    return key_map


def renumber_customers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: TimestampLike | None = None,
) -> DataFrame:
    """Renumber customers from 1 by creation date and cascade the new IDs to rentals and payments.

    Publishes all three tables in one transaction. Returns the old and new customer ID for each of their rows.
    """
    tables = open_tables(spark, source)
    customers = tables.store_customer.selectExpr("create_date", "customer_id AS old_id")
    renumbered = with_sequential_ids(customers, ["create_date", "old_id"], "new_id")
    with publishing(spark, target) as update:
        key_map = remap_ids(
            update, tables, CUSTOMERS, renumbered, get_run_timestamp(spark, now)
        )

    def select_old_ids(name: str) -> DataFrame:
        columns = (
            f"'{name}' AS table_name",
            f"{id_column(name)} AS row_id",
            "customer_id AS old_id",
        )
        return tables[name].selectExpr(*columns)

    return (
        reduce(
            DataFrame.union,
            map(select_old_ids, [CUSTOMERS, *get_child_tables(CUSTOMERS)]),
        )
        .join(key_map, "old_id", "left")
        .selectExpr(
            "table_name",
            "row_id",
            "old_id AS old_customer_id",
            "coalesce(new_id, old_id) AS customer_id",
        )
    )


def delete_unreferenced(
    update: Transaction, tables: Tables, table: str, condition: Column
) -> DataFrame:
    """Delete rows matching ``condition`` unless another table still references them.

    The result, also written to ``<table>_deletions``, contains each matching row's ``outcome`` and
    one reference count column per child table, named after that table.
    """
    id_col = id_column(table)
    child_dfs = {child: tables[child] for child in get_child_tables(table)}
    reference_counts = with_reference_counts(
        tables[table].where(condition).select(id_col), id_col, **child_dfs
    )
    outcome = when(sum(map(col, child_dfs), lit(0)) == 0, "deleted").otherwise(
        "refused"
    )
    outcomes = update.replace(
        f"{table}_deletions", reference_counts.withColumn("outcome", outcome), [id_col]
    )
    retained_df = tables[table].join(
        outcomes.where("outcome = 'deleted'"), id_col, "anti"
    )
    update.replace(table, with_current_terms(update, table, retained_df), [id_col])
    return outcomes


def delete_rows(
    spark: SparkSession,
    source: Source,
    table: str,
    ids: Sequence[int],
    target: str | None = None,
) -> DataFrame:
    """Delete rows by ID and publish the table. Rows that are still referenced are retained.

    If the target contains a restored database, rows are deleted from that database instead. In that case
    ``table`` can be any of its tables, all of its foreign keys are checked, and the result comes from ``purge_rows``.
    """
    with publishing(spark, target) as update:
        if is_restored(update):
            layout = get_database_layout(database_name(table))
            return purge_rows(
                update, {layout.name: col(layout.id_column).isin(list(ids))}
            )
        return delete_unreferenced(
            update,
            open_tables(spark, source),
            table,
            col(id_column(table)).isin(list(ids)),
        )


def delete_deactivated_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete deactivated customers with no rentals or payments and publish the customer table.

    Returns the deletion outcome and reference counts for each deactivated customer.
    """
    with publishing(spark, target) as update:
        outcomes = delete_unreferenced(
            update, open_tables(spark, source), CUSTOMERS, ~col("activebool")
        )
    return outcomes.withColumnsRenamed({"rental": "rentals", "payment": "payments"})


def save_watched_films(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    name: str = "watched_films",
    rebuild: bool = False,
) -> DataFrame:
    """Save each customer's watched films to a table, overwriting an existing table only if ``rebuild`` is set."""
    with publishing(spark, target) as update:
        if rebuild:
            update.drop(name)
        update.create(name, watched_films(spark, source), ["customer_id", "film_id"])
    return update.read(name)


def append_daily_takings(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Append daily revenue per staff member for ``[start, end)`` to ``daily_takings`` and return the table.

    If any ``(payment_day, staff_id)`` key already exists, appends nothing and raises
    ``ConstraintViolation`` with the conflicting keys.
    """
    payments = open_tables(spark, source).payment
    if start is not None:
        payments = payments.where(col("payment_date") >= timestamp_literal(start))
    if end is not None:
        payments = payments.where(col("payment_date") < timestamp_literal(end))
    daily_revenue = payments.groupBy(
        day_of("payment_date").alias("payment_day"), "staff_id"
    ).agg(count("*").alias("payments"), F.sum("amount").alias("revenue"))
    with publishing(spark, target) as update:
        schema = "payment_day date, staff_id bigint, payments bigint, revenue double"
        update.declare(DAILY_REVENUE, schema, ["payment_day", "staff_id"])
        update.append(DAILY_REVENUE, daily_revenue)
    return update.read(DAILY_REVENUE)
