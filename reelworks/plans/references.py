"""Delete and rekey rows in the restored database while enforcing all declared foreign keys."""

from collections.abc import Mapping
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, isnull, lit, try_add, when

from reelworks.concurrency import run_concurrently
from reelworks.functions.temporal import (
    HISTORY_END,
    TimestampLike,
    get_run_timestamp,
    timestamp_literal,
)
from reelworks.operators.constraints import (
    find_primary_key_violations,
    require_no_violations,
)
from reelworks.operators.mutations import (
    LAST_UPDATE_COLUMN,
    remap_key,
    with_reference_counts,
)
from reelworks.plans.restore import restore_missing
from reelworks.sources.layouts import (
    DATABASE_LAYOUTS,
    TableLayout,
    get_database_layout,
    get_referencing_fields,
)
from reelworks.sources.ledger import APPLIED
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, open_tables
from reelworks.sources.warehouse import Transaction, publishing

DELETIONS = "deletions"

# Rows in these tables can be purged once they are no longer referenced.
_LOOKUP_TABLES = (
    "inventory",
    "film",
    "actor",
    "category",
    "language",
    "address",
    "city",
    "country",
)


def purge_rows(update: Transaction, conditions: Mapping[str, Column]) -> DataFrame:
    """Delete rows matching each table's condition unless a retained row references them.

    Child tables are processed first, so deleting a child row can unblock its parent. Deletes never cascade.
    The result, also written to ``deletions``, contains each matching row's ``table_name``, ``key``,
    ``outcome``, reference count (``blockers``) and referencing tables (``blocked_by``).
    """
    sorter = TopologicalSorter(
        {
            table: [child for child, _ in get_referencing_fields(table)]
            for table in conditions
        }
    )
    sorter.prepare()
    outcomes = []
    while sorter.is_active():
        ready = sorter.get_ready()
        tasks = (
            partial(_purge_table, update, table, conditions[table])
            for table in ready
            if table in conditions
        )
        outcomes += run_concurrently(update.spark, *tasks)
        sorter.done(*ready)
    return update.replace(DELETIONS, reduce(DataFrame.union, outcomes))


def _purge_table(update: Transaction, table: str, requested: Column) -> DataFrame:
    key_cols = get_database_layout(table).key
    df = update.read(table)
    child_dfs = {
        child: update.read(child).select(field.name).toDF(key_cols[0])
        for child, field in get_referencing_fields(table)
    }
    reference_count = sum(map(col, child_dfs), lit(0).cast("bigint"))
    blocked_by = concat_ws(
        ",", *(when(col(child) > 0, child) for child in sorted(child_dfs))
    )
    outcomes = materialise(
        with_reference_counts(
            df.where(requested).select(key_cols), key_cols[0], **child_dfs
        ).select(
            lit(table).alias("table_name"),
            array(key_cols).alias("key"),
            when(reference_count == 0, "deleted").otherwise("refused").alias("outcome"),
            reference_count.alias("blockers"),
            when(reference_count > 0, blocked_by).alias("blocked_by"),
        )
    )
    deleted_keys = outcomes.where("outcome = 'deleted'").select(
        [col("key")[i].alias(name) for i, name in enumerate(key_cols)]
    )
    update.replace(table, df.join(deleted_keys, key_cols, "anti"), key_cols)
    return outcomes


def purge_database(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    returned_before: TimestampLike = "2005-01-01",
) -> DataFrame:
    """Purge old rentals, inactive customers and staff, and unreferenced lookup rows from the restored database.

    Tables missing from the target are first restored from the source export. Returns the deletion outcome
    for each candidate row, with its reference count and referencing tables.
    """
    conditions = {
        "rental": col("return_date") < timestamp_literal(returned_before),
        "customer": ~col("activebool"),
        "staff": ~col("active"),
    } | dict.fromkeys(_LOOKUP_TABLES, lit(True))
    with publishing(spark, target) as update:
        restore_missing(
            update,
            open_tables(spark, source).dump_line,
            [layout.name for layout in DATABASE_LAYOUTS],
        )
        outcomes = purge_rows(update, conditions)
    return outcomes.selectExpr(
        "table_name", "key[0] AS row_id", "outcome", "blockers", "blocked_by"
    )


def rekey_rows(
    update: Transaction,
    migration_name: str,
    key_maps: Mapping[str, DataFrame],
    now: Column,
) -> DataFrame:
    """Remap each table's primary keys from ``old_id`` to ``new_id`` and cascade the changes to foreign keys.

    A key change is rejected if the new ID is null or already exists in the table, or if a non-cascading
    foreign key references the row. Changed rows have ``last_update`` set to ``now``. The result contains
    ``old_key``, ``new_key``, ``parent_ids``, ``refused`` and ``last_update`` for each row of a rewritten
    table. It is stored under ``migration_name``, so reruns with the same name are idempotent.
    """
    report_table = f"{APPLIED}rekey_{migration_name}"
    if report_table not in update:
        validated_maps = run_concurrently(
            update.spark,
            *(partial(_validate_key_map, update, *entry) for entry in key_maps.items()),
        )
        key_changes = dict(zip(key_maps, validated_maps))
        affected_tables = {
            *key_changes,
            *(
                child
                for table in key_changes
                for child, field in get_referencing_fields(table)
                if field.cascades
            ),
        }
        tasks = (
            partial(
                _apply_key_changes, update, get_database_layout(table), key_changes, now
            )
            for table in sorted(affected_tables)
        )
        update.replace(
            report_table,
            reduce(DataFrame.union, run_concurrently(update.spark, *tasks)),
        )
    return update.read(report_table)


def _validate_key_map(update: Transaction, table: str, key_map: DataFrame) -> DataFrame:
    """Return the ``key_map`` entries that match existing rows, with a null ``new_id`` for rejected changes."""
    existing_ids = (
        update.read(table).select(get_database_layout(table).id_column).toDF("old_id")
    )
    changes = key_map.select("old_id", "new_id").join(existing_ids, "old_id", "semi")
    changes = changes.join(
        existing_ids.selectExpr("old_id AS new_id", "true AS is_taken"),
        "new_id",
        "left",
    )
    non_cascading_refs = {
        child: update.read(child).select(col(field.name).alias("old_id"))
        for child, field in get_referencing_fields(table)
        if not field.cascades
    }
    can_rekey = isnull("is_taken") & (sum(map(col, non_cascading_refs), lit(0)) == 0)
    changes = with_reference_counts(changes, "old_id", **non_cascading_refs).withColumn(
        "new_id", when(can_rekey, col("new_id"))
    )
    changes = materialise(changes.select("old_id", "new_id"))
    unpivoted_ids = changes.unpivot([], ["old_id", "new_id"], "side", "id").dropna()
    require_no_violations(
        find_primary_key_violations(unpivoted_ids, ["side", "id"]),
        f"the rule that a key map of {table} lists each id once",
    )
    return changes


def _apply_key_changes(
    update: Transaction,
    layout: TableLayout,
    moves: Mapping[str, DataFrame],
    now: Column,
) -> DataFrame:
    stored_df = update.read(layout.name)
    key_cols = layout.key
    df = stored_df.withColumns(
        {"old_key": concat_ws(",", *key_cols), "refused": lit(False)}
    )
    if layout.name in moves:
        rejection_flags = moves[layout.name].selectExpr(
            f"old_id AS {key_cols[0]}", "new_id IS NULL AS refused"
        )
        df = remap_key(
            df.drop("refused").join(rejection_flags, key_cols, "left"),
            key_cols[0],
            moves[layout.name],
            now,
        )
    for field in layout.references:
        if field.cascades and field.parent in moves:
            df = remap_key(df, field.name, moves[field.parent], now)
    df = materialise(df)
    update.replace(layout.name, df.select(stored_df.columns), key_cols)
    return df.select(
        lit(layout.name).alias("table_name"),
        "old_key",
        concat_ws(",", *key_cols).alias("new_key"),
        concat_ws(",", *(field.name for field in layout.references)).alias(
            "parent_ids"
        ),
        col("refused").eqNullSafe(True).alias("refused"),
        (
            col(LAST_UPDATE_COLUMN)
            if LAST_UPDATE_COLUMN in stored_df.columns
            else timestamp_literal(None)
        ).alias(LAST_UPDATE_COLUMN),
    )


def rekey_database(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    offset: int = 10**12,
    now: TimestampLike | None = None,
) -> DataFrame:
    """Add ``offset`` to the restored database's IDs once, for example before merging it with another database.

    Store IDs are unchanged because no declared foreign key would cascade the update. Tables missing from the
    target are first restored from the source export. See ``rekey_rows`` for rejection rules and output columns.
    """
    with publishing(spark, target) as update:
        restore_missing(
            update,
            open_tables(spark, source).dump_line,
            [layout.name for layout in DATABASE_LAYOUTS],
        )
        new_id = try_add("old_id", lit(offset))
        key_maps = {
            layout.name: update.read(layout.name)
            .select(layout.key)
            .toDF("old_id")
            .withColumn("new_id", new_id)
            for layout in DATABASE_LAYOUTS
            if layout.key_width == 1 and layout.name != "store"
        }
        return rekey_rows(
            update, f"by_{offset}", key_maps, get_run_timestamp(spark, now)
        )


def rekey_database_at_history_end(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``rekey_database`` with a fixed timestamp for reproducibility."""
    return rekey_database(spark, source, now=HISTORY_END)
