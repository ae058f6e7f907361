"""Versioned result tables using the write-audit-publish pattern.

Plain Parquet cannot be updated in place without exposing partial writes to readers. Every write
therefore goes to a new directory, and a small versioned manifest lists each table's directories.
Readers use the latest manifest. Publishing a manifest commits the transaction atomically, so a job
that stops earlier leaves the previous tables unchanged. Each location supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from reelworks.operators.constraints import (
    find_primary_key_violations,
    require_no_violations,
)
from reelworks.operators.joins import (
    join_null_safe,
    join_stored_tables,
    prefilter_by_keys,
    estimate_sort_tasks,
)
from reelworks.operators.mutations import fill_defaults
from reelworks.operators.sizing import fits_broadcast
from reelworks.sources.scratch import new_scratch_path, scratch_scope
from reelworks.sources.storage import StoragePath

_log = logging.getLogger(__name__)

# Upserts are stored in change files until their cumulative bytes written reach this fraction of the base table size.
_COMPACTION_RATIO = 0.5
_TOMBSTONE_COLUMN = "_removed"
_FULL_KEY_COLUMN = "_whole_key"

# Appended directories are compacted once there are this many of a similar size.
_COMBINE_FOLDERS = 8


class Snapshot:
    """The tables of one published version, with their metadata (cursors, last IDs) in ``notes``."""

    def __init__(self, spark: SparkSession, location: str, tables: dict, notes: dict):
        self.spark = spark
        self.notes = notes
        self._location = location
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def key(self, name: str) -> list[str]:
        """Return a table's primary key columns, or an empty list if it has no key."""
        return self._table(name)["key"]

    def schema(self, name: str) -> StructType:
        """Return a table's declared schema."""
        return StructType.fromJson(self._table(name)["schema"])

    def folders(self) -> set[str]:
        """Return all data directories referenced by this version, relative to the warehouse location."""
        return {
            folder
            for table in self._tables.values()
            for folder in table["rows"] + table["changes"]
        }

    def read(self, name: str) -> DataFrame:
        """Read a table, applying any pending upserts and deletes (merge-on-read)."""
        return self._current_rows(name, lambda rows: rows)

    def lookup(
        self, name: str, keys_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Prefilter a table to the keys in ``keys_df`` before any shuffle. Some unmatched rows may remain."""
        return self._current_rows(
            name, lambda rows: prefilter_by_keys(rows, keys_df, join_keys)
        )

    def _current_rows(
        self, name: str, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = self._table(name)
        base_df = prefilter(self._scan(table["rows"], self.schema(name)))
        if not table["changes"]:
            return base_df
        changes_df = self._changes(name)
        upserts_df = prefilter(
            changes_df.where(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        )
        return _exclude_changed_keys(base_df, changes_df, table["key"]).unionByName(
            upserts_df
        )

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"no table {name} has been published at {self._location}")
        return self._tables[name]

    def _changes(self, name: str) -> DataFrame:
        return self._scan(
            self._table(name)["changes"],
            self.schema(name).add(_TOMBSTONE_COLUMN, "boolean"),
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return (
                self.spark.range(1)
                .limit(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self._location}/{folder}" for folder in folders)
        )


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, so they can be audited before publishing."""

    def declare(
        self, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if name not in self:
            self._define(
                name,
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                key,
                [],
            )

    def create(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> None:
        """Create a table from a query. If the table exists, leave it unchanged and skip the query."""
        if name not in self:
            self.replace(name, rows, key)

    def replace(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Create or replace a table from a query and return the stored rows."""
        self._define(name, rows.schema, key, [self._write(name, rows)])
        return self.read(name)

    def overwrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an existing table, preserving its schema and primary key, and return the stored rows."""
        return self.replace(
            name, rows.select(self._typed_columns(name)), self.key(name)
        )

    def drop(self, name: str) -> None:
        """Drop a table if it exists. It remains available in earlier versions."""
        self._tables.pop(name, None)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows cast to the table's schema and return them as stored. A duplicate key fails the whole append."""
        self.declare(name, rows.schema)
        folder = self._write(name, rows.select(self._typed_columns(name)))
        appended_df = self._scan([folder], self.schema(name))
        if appended_df.isEmpty():
            return appended_df
        if key := self.key(name):
            keys_df = (
                self.lookup(name, appended_df, key)
                .select(key)
                .union(appended_df.select(key))
            )
            require_no_violations(
                find_primary_key_violations(keys_df, key), f"the primary key of {name}"
            )
        if self._table(name)["changes"]:
            # Upsert instead, since a pending tombstone for the same key would hide an appended row.
            self.upsert(name, appended_df)
        else:
            self._table(name)["rows"].append(folder)
            self._combine_newest(name)
        return appended_df

    def upsert(self, name: str, rows: DataFrame, remove: Column | None = None) -> None:
        """Upsert rows by primary key, treating rows that match ``remove`` as deletes.

        Only the changes since the last compaction are written, not the base table. They are compacted
        into it once the cumulative cost of rewriting them is close to the cost of compaction. A
        duplicate key in ``rows`` fails the whole upsert.
        """
        table, key = self._table(name), self.key(name)
        if not key:
            raise ValueError(f"table {name} has no key to upsert by")
        is_deleted = lit(False) if remove is None else remove.eqNullSafe(True)
        typed_df = rows.select(
            *self._typed_columns(name), is_deleted.alias(_TOMBSTONE_COLUMN)
        )
        folder = self._write(name, typed_df)
        incoming_df = self._scan([folder], typed_df.schema)
        require_no_violations(
            find_primary_key_violations(incoming_df, key).where(col("rows") > 1),
            f"the primary key of {name}",
        )
        if table["carried_bytes"] >= _COMPACTION_RATIO * self._bytes(table["rows"]):
            upserts_df = incoming_df.where(~col(_TOMBSTONE_COLUMN)).drop(
                _TOMBSTONE_COLUMN
            )
            self.replace(
                name,
                self._in_order(
                    name,
                    _exclude_changed_keys(self.read(name), incoming_df, key).union(
                        upserts_df
                    ),
                ),
                key,
            )
            return
        if table["changes"]:
            changes_df = _exclude_changed_keys(
                self._changes(name), incoming_df, key
            ).union(incoming_df)
            folder = self._write(name, changes_df.hint("rebalance"))
        table["changes"] = [folder]
        table["carried_bytes"] += self._bytes([folder])

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows whose primary key is in ``keys_df``. Unmatched keys are ignored."""
        deletes_df = fill_defaults(
            keys_df.select(self.key(name)).distinct(), self.schema(name), {}
        )
        self.upsert(name, deletes_df, remove=lit(True))

    def _combine_newest(self, name: str) -> None:
        """Compact the newest directories into one, starting at the first no larger than all later ones combined.

        This keeps both the directory count and the number of rewrites per row logarithmic.
        """
        folders = self._table(name)["rows"]
        sizes = [self._bytes([folder]) for folder in folders]
        for start in range(len(folders) - _COMBINE_FOLDERS + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                combined_df = self._scan(folders[start:], self.schema(name))
                folders[start:] = [self._write(name, self._in_order(name, combined_df))]
                return

    def _in_order(self, name: str, rows: DataFrame) -> DataFrame:
        """Sort by primary key (or the first column if there is none) so disjoint file ranges enable data skipping."""
        return rows.orderBy(self.key(name) or rows.columns[:1])

    def _define(
        self, name: str, schema: StructType, key: Sequence[str], folders: list[str]
    ) -> None:
        schema_json = schema.toNullable().jsonValue()
        self._tables[name] = {
            "schema": schema_json,
            "key": list(key),
            "rows": folders,
            "changes": [],
            "carried_bytes": 0,
        }

    def _typed_columns(self, name: str) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema(name)]

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._location}/{folder}")
        _log.info("wrote %s/%s", self._location, folder)
        return folder

    def _bytes(self, folders: list[str]) -> int:
        return sum(
            StoragePath(self.spark, f"{self._location}/{folder}").size()
            for folder in folders
        )


def _exclude_changed_keys(
    rows: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` with ``changes_df`` on ``key``, using more tasks if there are too few shuffle partitions."""
    keys_df = changes_df.select(*key)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        fits_broadcast(keys_df)
        or estimate_sort_tasks(rows, keys_df) <= shuffle_partitions
    ):
        return join_null_safe(rows, keys_df, key, "anti")
    # Wrap the join key in a struct to make the comparison null-safe.
    key_struct = struct(*key).alias(_FULL_KEY_COLUMN)
    unchanged_df = join_stored_tables(
        rows.select("*", key_struct).drop(*key),
        keys_df.select(key_struct),
        [_FULL_KEY_COLUMN],
        "anti",
    )
    return unchanged_df.select("*", f"{_FULL_KEY_COLUMN}.*").select(rows.columns)


class Warehouse:
    """The tables published at one location, which defaults to a new path in the scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/")
            if location
            else new_scratch_path(spark, "warehouse")
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.snapshot().read(name)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent snapshot of all tables at ``version``, which defaults to the latest."""
        manifest_json = self._manifest(self.version() if version is None else version)
        return Snapshot(self.spark, self.location, **json.loads(manifest_json))

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so a binary search avoids a directory listing."""
        low, high = 0, 1
        while self._manifest_path(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._manifest_path(mid).exists() else (low, mid)
        return low

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is published if the block raises."""
        version = self.version()
        original_json = self._manifest(version)
        manifest = json.loads(original_json)
        yield Transaction(self.spark, self.location, **manifest)
        if (updated_json := json.dumps(manifest)) == original_json:
            return
        staging_path = StoragePath(
            self.spark, f"{self.location}/_versions/draft-{uuid.uuid4().hex}"
        )
        staging_path.write_text(updated_json)
        if not staging_path.rename(self._manifest_path(version + 1)):
            raise RuntimeError(
                f"another job published to {self.location} first; run this one again"
            )
        _log.info("published version %d of %s", version + 1, self.location)

    def _manifest(self, version: int) -> str:
        return (
            self._manifest_path(version).read_text()
            if version
            else '{"tables": {}, "notes": {}}'
        )

    def _manifest_path(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/_versions/{version:010d}.json")


@contextmanager
def publishing(spark: SparkSession, target: str | None) -> Iterator[Transaction]:
    """Open a warehouse transaction at ``target`` for one job run, and clean up its intermediate tables on exit."""
    with scratch_scope(spark), Warehouse(spark, target).update() as txn:
        yield txn
