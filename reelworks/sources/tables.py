"""Schemas, primary keys, foreign keys and readers for the rental chain's typed tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelworks.functions.temporal import TimestampLike, timestamp_literal
from reelworks.operators.joins import prefilter_by_keys
from reelworks.sources.warehouse import Snapshot

SCHEMAS = {
    "rental": """rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
        return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz""",
    "payment": """payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint,
        amount decimal(5,2), payment_date timestamp_ntz""",
    "rental_feed": """change_id bigint, load_hour timestamp_ntz, rental_id bigint, rental_date timestamp_ntz,
        inventory_id bigint, customer_id bigint, return_date timestamp_ntz, staff_id bigint""",
    "film": """film_id bigint, title string, description string, release_year int, language_id bigint,
        rental_duration smallint, rental_rate decimal(4,2), length smallint, replacement_cost decimal(5,2),
        rating string, last_update timestamp_ntz, special_features array<string>""",
    "film_category": "film_id bigint, category_id bigint, last_update timestamp_ntz, name string",
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
    "store_customer": """customer_id bigint, store_id bigint, first_name string, last_name string,
        email string, address_id bigint, activebool boolean, create_date date, last_update timestamp_ntz,
        active int""",
    "store": """store_id bigint, manager_staff_id bigint, address_id bigint, last_update timestamp_ntz,
        manager_first_name string, manager_last_name string""",
    "address": """address_id bigint, address string, address2 string, district string, city_id bigint,
        postal_code string, phone string, last_update timestamp_ntz, city string, country_id bigint,
        country string""",
    "dump_line": "line_id bigint, file_name string, table_name string, line string",
}

PRIMARY_KEYS = {
    "rental": ["rental_id"],
    "payment": ["payment_id"],
    "film": ["film_id"],
    "film_category": ["film_id", "category_id"],
    "actor": ["actor_id"],
    "film_actor": ["actor_id", "film_id"],
    "inventory": ["inventory_id"],
    "store_customer": ["customer_id"],
    "store": ["store_id"],
    "address": ["address_id"],
}


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` in ``child`` to the primary key of the same name in ``parent``."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("rental", "inventory_id", "inventory"),
    ForeignKey("rental", "customer_id", "store_customer"),
    ForeignKey("payment", "customer_id", "store_customer"),
    ForeignKey("payment", "rental_id", "rental"),
    ForeignKey("inventory", "film_id", "film"),
    ForeignKey("inventory", "store_id", "store"),
    ForeignKey("store_customer", "store_id", "store"),
    ForeignKey("store_customer", "address_id", "address"),
    ForeignKey("store", "address_id", "address"),
    ForeignKey("film_category", "film_id", "film"),
    ForeignKey("film_actor", "film_id", "film"),
    ForeignKey("film_actor", "actor_id", "actor"),
)


def get_table_schema(table: str) -> StructType:
    """Return a table's declared schema as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[table])


def id_column(table: str) -> str:
    """Return the name of a table's single-column primary key."""
    if len(primary_key := PRIMARY_KEYS.get(table, [])) != 1:
        raise ValueError(f"{table} is not a table with an id of its own")
    return primary_key[0]


def get_child_tables(table: str) -> list[str]:
    """Return the tables that have a foreign key to ``table``."""
    return [
        foreign_key.child for foreign_key in FOREIGN_KEYS if foreign_key.parent == table
    ]


class Tables:
    """Exposes the tables in ``SCHEMAS`` as attributes.

    DataFrames passed as keyword arguments are used as is. Other tables are read lazily, so a job needs
    only the tables it accesses. They come from ``<folder>/<name>.parquet``, or from the catalog as
    ``<database>.<name>``. Catalog tables keep their partitioning and bucketing, so with ``rental``
    and ``payment`` bucketed by ``rental_id`` the largest join needs no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
        **frames: DataFrame,
    ):
        if unknown_tables := sorted(frames.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        if folder and database:
            raise ValueError("give a folder or a database, not both")
        self.spark = spark
        self._folder = folder
        self._database = database
        self._frames = frames
        self._lookups: dict[str, Callable[[DataFrame, list[str]], DataFrame]] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        if self._folder:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self._folder}/{name}.parquet"
            )
        if self._database:
            return self.spark.table(f"{self._database}.{name}").to(
                get_table_schema(name)
            )
        raise LookupError(
            f"table {name} was not given, and there is no folder or database to read it from"
        )

    def replace(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced."""
        tables = Tables(
            self.spark, self._folder, self._database, **(self._frames | frames)
        )
        tables._lookups = {
            name: lookup for name, lookup in self._lookups.items() if name not in frames
        }
        return tables

    def stored_in(self, snapshot: Snapshot, **stored_names: str) -> "Tables":
        """Return a copy that reads the given tables from ``snapshot``, using their names in ``stored_names``."""
        frames = {
            name: snapshot.read(stored_name).select(get_table_schema(name).names)
            for name, stored_name in stored_names.items()
        }
        tables = self.replace(**frames)
        tables._lookups |= {
            name: partial(snapshot.lookup, stored_name)
            for name, stored_name in stored_names.items()
        }
        return tables

    def lookup(self, name: str, keys_df: DataFrame, join_keys: list[str]) -> DataFrame:
        """Prefilter a table to the keys in ``keys_df`` before any shuffle. Some unmatched rows may remain."""
        return (
            self._lookups[name](keys_df, join_keys)
            if name in self._lookups
            else prefilter_by_keys(self[name], keys_df, join_keys)
        )

    def rented_before(self, cutoff: TimestampLike) -> "Tables":
        """Return a copy with ``rental`` filtered to rentals that started before ``cutoff``."""
        return self.replace(
            rental=self.rental.where(col("rental_date") < timestamp_literal(cutoff))
        )

    def paid_before(self, cutoff: TimestampLike) -> "Tables":
        """Return a copy with ``payment`` filtered to payments made before ``cutoff``."""
        return self.replace(
            payment=self.payment.where(col("payment_date") < timestamp_literal(cutoff))
        )


Source = str | Tables | Callable[[], Tables]


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's input: a directory of Parquet tables, a ``Tables`` instance or a factory function.

    Streams reopen the directory or call the factory for every micro-batch, so they pick up new rows.
    """
    if callable(source):
        return source()
    return source if isinstance(source, Tables) else Tables(spark, str(source))
