"""Validate the hourly rental loads and merge them into the rental table.

A *change* is the full after-image of one rental. Changes can be duplicated, late or out of order, so
each stored rental records the ``change_id`` that last wrote it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from reelworks.concurrency import run_concurrently
from reelworks.functions.temporal import timestamp_literal
from reelworks.operators.constraints import (
    require_no_violations,
    find_unique_violations,
)
from reelworks.operators.joins import prefilter_by_keys
from reelworks.operators.mutations import get_max_id, get_latest_changes
from reelworks.operators.ordered import with_running_aggregates, with_sequential_ids
from reelworks.operators.ranking import first_per_group
from reelworks.operators.sizing import materialise_for_size_stats
from reelworks.sources.layouts import LAYOUTS
from reelworks.sources.published import last_id_note
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables
from reelworks.sources.warehouse import Transaction, publishing

RENTALS = "rental"
QUARANTINE = "rental_feed_quarantine"
REJECTS = "rental_feed_rejects"
ASSIGNED_IDS = "issued_rental_ids"
KEY_VIOLATIONS = "rental_key_violations"

REQUIRED_COLUMNS = ("rental_date", "inventory_id", "customer_id", "staff_id")
_PARENT_TABLES = {"inventory_id": "inventory", "customer_id": "store_customer"}
_RENTAL_UNIQUE_KEY = list(LAYOUTS["rental"].unique)


def validate_changes(
    changes: DataFrame,
    tables: Tables,
    required_columns: tuple[str, ...] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Deduplicate changes and add a ``faults`` array with the ``column_name`` and ``rule`` of each failed check."""
    joined, checks = changes.distinct(), []
    for column in required_columns:
        failed_rule = when(isnull(column), "not_null")
        if column in _PARENT_TABLES:
            parent_lookup = tables[_PARENT_TABLES[column]].selectExpr(
                column, f"true AS has_{column}"
            )
            joined = joined.join(
                prefilter_by_keys(parent_lookup, changes, [column]), column, "left"
            )
            failed_rule = failed_rule.when(isnull(f"has_{column}"), "foreign_key")
        checks.append(
            struct(lit(column).alias("column_name"), failed_rule.alias("rule"))
        )
    violations = F.filter(array(checks), lambda check: check["rule"].isNotNull())
    return joined.select(*changes.columns, violations.alias("faults"))


def quarantine_changes(txn: Transaction, validated: DataFrame) -> None:
    """Upsert the full rows of invalid changes into the quarantine table. Redelivered changes are stored once."""
    txn.declare(QUARANTINE, validated.schema, ["change_id"])
    txn.upsert(QUARANTINE, validated.where("size(faults) > 0"))


def seed_rentals(txn: Transaction, tables: Tables) -> None:
    """Initialise the rental table for its first load, from the restored table if present or else from the source."""
    if RENTALS in txn and "change_id" in txn.schema(RENTALS).names:
        return
    rentals = txn.read(RENTALS) if RENTALS in txn else tables.rental
    seed = rentals.withColumns(
        {"action": lit("kept"), "change_id": lit(None).cast("bigint")}
    )
    txn.replace(RENTALS, seed, ["rental_id"])
    # After a new restore these tables are stale: they describe loads that are no longer in the rental table.
    txn.drop(ASSIGNED_IDS)
    txn.drop(KEY_VIOLATIONS)


def build_rental_upserts(txn: Transaction, changes: DataFrame) -> DataFrame:
    """Build the rental rows to upsert from accepted changes, each with its ``previous`` customer."""
    existing_rentals = txn.lookup(RENTALS, changes, ["rental_id"]).select(
        "rental_id", "change_id", "customer_id"
    )
    return get_latest_changes(
        changes, existing_rentals, "rental_id", "change_id"
    ).selectExpr(
        "*",
        "load_hour AS last_update",
        "if(previous IS NULL, 'inserted', 'updated') AS action",
    )


def rental_feed_rejects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine changes with a null required value or an unknown inventory item or customer, and return the reasons.

    The result, stored as ``rental_feed_rejects``, covers only this feed. The quarantine table is shared with the loads.
    """
    tables = open_tables(spark, source)
    with publishing(spark, target) as txn:
        rejected = materialise(
            validate_changes(tables.rental_feed, tables).where("size(faults) > 0")
        )
        quarantine_changes(txn, rejected)
        return txn.replace(
            REJECTS, rejected.select("change_id", "load_hour", inline("faults"))
        )


def hourly_rental_load(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the rental feed into the stored rental table, and return that table.

    For each rental, the accepted change with the highest id is applied. Changes from offline tills are
    assigned new rental ids, recorded in ``issued_rental_ids``. A new rental that duplicates another
    rental's unique key is dropped. Rejected and dropped changes go to ``rental_feed_quarantine``.
    Remaining unique key violations, which corrections can cause, are listed in ``rental_key_violations``
    and fail the load if ``strict`` is set. ``action`` records whether a row was last kept, updated or
    inserted. The merge is idempotent.
    """
    tables = open_tables(spark, source)
    with publishing(spark, target) as txn:
        _, validated = run_concurrently(
            spark,
            lambda: seed_rentals(txn, tables),
            lambda: materialise(validate_changes(tables.rental_feed, tables)),
        )
        candidate_upserts = materialise(
            build_rental_upserts(txn, _assign_rental_ids(txn, validated)).drop(
                "previous"
            )
        )
        duplicates = materialise(_find_duplicate_rentals(txn, candidate_upserts))
        upserts = candidate_upserts.join(duplicates, "rental_id", "anti")
        duplicate_violation = expr(
            "array(named_struct('column_name', CAST(NULL AS string), 'rule', 'repeated_loan'))"
        )
        duplicate_changes = validated.join(duplicates, "change_id", "semi").withColumn(
            "faults", duplicate_violation
        )
        run_concurrently(
            spark,
            lambda: txn.upsert(RENTALS, upserts),
            lambda: quarantine_changes(txn, validated.unionByName(duplicate_changes)),
        )
        violations = _report_key_violations(txn, upserts)
        if strict:
            require_no_violations(violations, "a unique key of rental")
    return txn.read(RENTALS).drop("change_id")


def _assign_rental_ids(txn: Transaction, validated: DataFrame) -> DataFrame:
    """Return the accepted changes, assigning sequential rental ids to those without one.

    Changes that were assigned an id in an earlier run are skipped.
    """
    txn.declare(ASSIGNED_IDS, "change_id bigint, rental_id bigint")
    accepted = validated.where("size(faults) = 0")
    unassigned = accepted.where("rental_id IS NULL").join(
        txn.read(ASSIGNED_IDS), "change_id", "anti"
    )
    metadata_key = last_id_note(RENTALS)
    last_id = get_max_id(
        "rental_id", txn.read(RENTALS), validated, issued=txn.notes.get(metadata_key)
    )
    assigned = with_sequential_ids(unassigned, ["change_id"], "rental_id", last_id)
    txn.notes[metadata_key] = last_id + assigned.count()
    if txn.notes[metadata_key] > last_id:
        txn.append(ASSIGNED_IDS, assigned)
    return accepted.where("rental_id IS NOT NULL").unionByName(assigned)


def _find_duplicate_rentals(txn: Transaction, upserts: DataFrame) -> DataFrame:
    """Find inserts whose timestamp, inventory item and customer match a stored rental or an insert with a lower id."""
    inserts = upserts.where("action = 'inserted'")
    unchanged = txn.lookup(RENTALS, inserts, _RENTAL_UNIQUE_KEY).join(
        upserts, "rental_id", "anti"
    )
    candidates = upserts.selectExpr(
        *_RENTAL_UNIQUE_KEY, "rental_id", "action = 'inserted' AS is_new"
    ).unionByName(
        unchanged.selectExpr(*_RENTAL_UNIQUE_KEY, "rental_id", "false AS is_new")
    )
    deduplicated = first_per_group(
        candidates, _RENTAL_UNIQUE_KEY, ["is_new", "rental_id"]
    )
    return inserts.join(deduplicated, "rental_id", "anti").select(
        "rental_id", "change_id"
    )


def _report_key_violations(txn: Transaction, upserts: DataFrame) -> DataFrame:
    """Store and return the rentals that violate a unique key.

    The first audit scans the whole table. After that, only upserted or previously reported keys can be duplicated.
    """
    columns = ["rental_id", *_RENTAL_UNIQUE_KEY]
    all_rentals = (
        None
        if KEY_VIOLATIONS in txn
        else materialise_for_size_stats(txn.read(RENTALS).select(columns))
    )

    def find_violations(key_columns: list[str]) -> DataFrame:
        if (candidates := all_rentals) is None:
            keys_to_check = upserts.select(key_columns).union(
                txn.read(KEY_VIOLATIONS).select(key_columns)
            )
            candidates = txn.lookup(RENTALS, keys_to_check, key_columns).select(columns)
        return find_unique_violations(candidates, key_columns).withColumn(
            "unique_key", lit(", ".join(key_columns))
        )

    id_violations, unique_key_violations = run_concurrently(
        txn.spark,
        lambda: find_violations(["rental_id"]),
        lambda: find_violations(_RENTAL_UNIQUE_KEY),
    )
    return txn.replace(KEY_VIOLATIONS, id_violations.unionByName(unique_key_violations))


def load_order_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the new rentals in each load and how many of them a rental date cursor would miss.

    The batch refresh assumes that loads arrive in rental date order. ``cursor_before`` is the rental date
    high watermark before the load, and a new rental dated at or before it counts as ``missed``.
    """
    tables = open_tables(spark, source)
    feed = tables.rental_feed
    dated_changes = feed.dropna(subset=["rental_id", "rental_date"])
    new_rentals = materialise(
        first_per_group(dated_changes, ["rental_id"], ["load_hour", "change_id"])
        .join(
            prefilter_by_keys(tables.rental, dated_changes, ["rental_id"]),
            "rental_id",
            "anti",
        )
        .select("load_hour", "rental_date")
    )
    delivery_counts = feed.groupBy("load_hour").agg(
        count("*").alias("delivered"), count_distinct("change_id").alias("changes")
    )
    new_rental_stats = new_rentals.groupBy("load_hour").agg(
        count("*").alias("new_rentals"), F.max("rental_date").alias("latest")
    )
    initial_watermark = tables.rental.agg(F.max("rental_date")).first()[0]
    loads = materialise(delivery_counts.join(new_rental_stats, "load_hour", "left"))
    loads = with_running_aggregates(
        loads, [], ["load_hour"], before=True, arrived_latest=("max", "latest")
    )
    loads = loads.withColumn(
        "cursor_before",
        greatest("arrived_latest", timestamp_literal(initial_watermark)),
    )
    missed_counts = (
        new_rentals.join(loads, "load_hour")
        .where("rental_date <= cursor_before")
        .groupBy("load_hour")
        .agg(count("*").alias("missed"))
    )
    return (
        loads.join(missed_counts, "load_hour", "left")
        .fillna(0, ["new_rentals", "missed"])
        .select(
            "load_hour",
            "delivered",
            "changes",
            "new_rentals",
            "cursor_before",
            "missed",
        )
    )
