"""Database-style insert, update and delete semantics as DataFrame transformations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reelworks.operators.ranking import first_per_group

LAST_UPDATE_COLUMN = "last_update"


def get_max_id(column: str, *tables: DataFrame, issued: int | None = None) -> int:
    """Return the maximum id across the tables and the last ``issued`` id, or 0 if there is none."""
    ids_df = reduce(DataFrame.union, (table.select(column) for table in tables))
    if issued is not None:
        ids_df = ids_df.where(col(column) > issued)
    return ids_df.agg(coalesce(F.max(column), lit(issued or 0))).first()[0]


def fill_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform ``df`` to a schema, filling missing columns with their default or null. Existing nulls are preserved."""

    def column_or_default(name: str) -> Column:
        return col(name) if name in df.columns else lit(defaults.get(name))

    return df.select(
        [
            column_or_default(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def update_rows(
    target_df: DataFrame, updates_df: DataFrame, key: str, updated_at: Column
) -> DataFrame:
    """Apply updates to matching rows and set their ``last_update``. ``updates_df`` must have one row per key."""
    update_cols = [column for column in updates_df.columns if column != key]
    is_matched = isnotnull("_new")
    new_values = {column: col("_new")[column] for column in update_cols} | {
        LAST_UPDATE_COLUMN: updated_at
    }
    return (
        target_df.join(
            updates_df.select(key, struct(key, *update_cols).alias("_new")), key, "left"
        )
        .withColumns(
            {
                name: when(is_matched, value).otherwise(col(name))
                for name, value in new_values.items()
            }
        )
        .select(target_df.columns)
    )


def remap_key(
    df: DataFrame, column: str, key_map_df: DataFrame, updated_at: Column
) -> DataFrame:
    """Remap ``column`` from ``old_id`` to ``new_id``. The mapping is applied once, not transitively.

    Unmapped values are unchanged. Remapped rows get a new ``last_update`` if the table has that column.
    """
    new_values = {column: coalesce("new_id", column)}
    if LAST_UPDATE_COLUMN in df.columns:
        new_values[LAST_UPDATE_COLUMN] = when(
            isnotnull("new_id"), updated_at
        ).otherwise(col(LAST_UPDATE_COLUMN))
    joined_df = df.join(
        key_map_df.select(col("old_id").alias(column), "new_id"), column, "left"
    )
    return joined_df.withColumns(new_values).select(df.columns)


def with_reference_counts(
    parents: DataFrame, key: str, **children: DataFrame
) -> DataFrame:
    """Add one column per child table, named after its keyword, counting the rows that reference each parent."""
    for name, child_df in children.items():
        counts_df = child_df.groupBy(key).agg(count("*").alias(name))
        parents = parents.join(counts_df, key, "left").fillna(0, [name])
    return parents


def get_latest_changes(
    changes_df: DataFrame, target_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the highest-version change per key, unless the target row is at least as new.

    The ``previous`` struct holds the target row being replaced, or null. Duplicate and stale
    changes are dropped, so the result does not depend on arrival order.
    """
    previous_df = target_df.select(key, struct(target_df.columns).alias("previous"))
    previous_version = col("previous")[version_col]
    return (
        first_per_group(changes_df, [key], [desc(version_col)])
        .join(previous_df, key, "left")
        .where(previous_version.isNull() | (previous_version < col(version_col)))
    )
