"""Table layouts for the text export: ordered fields, constraints, primary keys and foreign keys."""

from dataclasses import dataclass
from decimal import Decimal

# Valid film ratings, from least to most restrictive, and the valid range of release years.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
FIRST_YEAR, LAST_YEAR = 1901, 2155

TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. ``domain`` is ``rating`` or ``year``; ``parent`` is the table a foreign key references.

    If ``cascades`` is true, updates to the parent key cascade to this column. Otherwise they are restricted.
    """

    name: str
    type: str = "bigint"
    nullable: bool = False
    max_length: int | None = None
    domain: str | None = None
    parent: str | None = None
    cascades: bool = True


@dataclass(frozen=True)
class TableLayout:
    """A table definition. The primary key is the first ``key_width`` fields (at most two, all ID columns)."""

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    unique: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.fields[: self.key_width]]

    @property
    def id_column(self) -> str:
        if self.key_width != 1:
            raise ValueError(f"{self.name} is not a table with an id of its own")
        return self.fields[0].name

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def _table(name: str, *fields: Field, **key_options) -> TableLayout:
    return TableLayout(name, fields, **key_options)


def _text_field(
    name: str, max_length: int | None = None, nullable: bool = False
) -> Field:
    return Field(name, "string", nullable, max_length)


def _foreign_key_field(parent: str, cascades: bool = True) -> Field:
    return Field(f"{parent}_id", parent=parent, cascades=cascades)


_NAME_FIELDS = (_text_field("first_name", 45), _text_field("last_name", 45))
_RATING_FIELD = Field("rating", "string", nullable=True, domain="rating")
_LAST_UPDATE_FIELD = Field("last_update", TIMESTAMP)

DATABASE_LAYOUTS = (
    _table("actor", Field("actor_id"), *_NAME_FIELDS, _LAST_UPDATE_FIELD),
    _table(
        "address",
        Field("address_id"),
        _text_field("address", 50),
        _text_field("address2", 50, nullable=True),
        _text_field("district", 20),
        _foreign_key_field("city", cascades=False),
        _text_field("postal_code", 10, nullable=True),
        _text_field("phone", 20),
        _LAST_UPDATE_FIELD,
    ),
    _table(
        "category", Field("category_id"), _text_field("name", 25), _LAST_UPDATE_FIELD
    ),
    _table(
        "city",
        Field("city_id"),
        _text_field("city", 50),
        _foreign_key_field("country", cascades=False),
        _LAST_UPDATE_FIELD,
    ),
    _table(
        "country", Field("country_id"), _text_field("country", 50), _LAST_UPDATE_FIELD
    ),
    _table(
        "customer",
        Field("customer_id"),
        Field("store_id"),
        *_NAME_FIELDS,
        _text_field("email", 50, nullable=True),
        _foreign_key_field("address"),
        Field("activebool", "boolean"),
        Field("create_date", "date"),
        Field("last_update", TIMESTAMP, nullable=True),
        Field("active", "int", nullable=True),
    ),
    _table(
        "film",
        Field("film_id"),
        _text_field("title", 255),
        _text_field("description", nullable=True),
        Field("release_year", "int", nullable=True, domain="year"),
        _foreign_key_field("language"),
        Field("rental_duration", "smallint"),
        Field("rental_rate", "decimal(4,2)"),
        Field("length", "smallint", nullable=True),
        Field("replacement_cost", "decimal(5,2)"),
        _RATING_FIELD,
        _LAST_UPDATE_FIELD,
        Field("special_features", "array<string>", nullable=True),
    ),
    _table(
        "film_actor",
        _foreign_key_field("actor"),
        _foreign_key_field("film"),
        _LAST_UPDATE_FIELD,
        key_width=2,
    ),
    _table(
        "film_category",
        _foreign_key_field("film"),
        _foreign_key_field("category"),
        _LAST_UPDATE_FIELD,
        key_width=2,
    ),
    _table(
        "inventory",
        Field("inventory_id"),
        _foreign_key_field("film"),
        Field("store_id"),
        _LAST_UPDATE_FIELD,
    ),
    _table(
        "language", Field("language_id"), _text_field("name", 20), _LAST_UPDATE_FIELD
    ),
    _table(
        "payment",
        Field("payment_id"),
        _foreign_key_field("customer"),
        _foreign_key_field("staff"),
        _foreign_key_field("rental"),
        Field("amount", "decimal(5,2)"),
        Field("payment_date", TIMESTAMP),
    ),
    _table(
        "rental",
        Field("rental_id"),
        Field("rental_date", TIMESTAMP),
        _foreign_key_field("inventory"),
        _foreign_key_field("customer"),
        Field("return_date", TIMESTAMP, nullable=True),
        _foreign_key_field("staff", cascades=False),
        _LAST_UPDATE_FIELD,
        unique=("rental_date", "inventory_id", "customer_id"),
    ),
    _table(
        "staff",
        Field("staff_id"),
        *_NAME_FIELDS,
        _foreign_key_field("address"),
        _text_field("email", 50, nullable=True),
        Field("store_id"),
        Field("active", "boolean"),
        _text_field("username", 16),
        _text_field("password", 40, nullable=True),
        _LAST_UPDATE_FIELD,
        Field("picture", "binary", nullable=True),
    ),
    _table(
        "store",
        Field("store_id"),
        Field("manager_staff_id", parent="staff"),
        _foreign_key_field("address"),
        _LAST_UPDATE_FIELD,
        unique=("manager_staff_id",),
    ),
)

# Reduced layout for new film submissions. This is not a database table.
NEW_FILM_LAYOUT = _table(
    "new_film",
    _text_field("title", 255),
    _text_field("description", nullable=True),
    Field("language_id"),
    _RATING_FIELD,
    key_width=0,
)

LAYOUTS = {layout.name: layout for layout in (*DATABASE_LAYOUTS, NEW_FILM_LAYOUT)}

# Defaults for columns omitted on insert. ``last_update`` and ``create_date`` default to the current time and date.
COLUMN_DEFAULTS = {
    "customer": {"activebool": True},
    "film": {
        "rental_duration": 3,
        "rental_rate": Decimal("4.99"),
        "replacement_cost": Decimal("19.99"),
        "rating": "G",
    },
    "staff": {"active": True},
}


def get_database_layout(table: str) -> TableLayout:
    """Return the layout of a database table."""
    if LAYOUTS.get(table) not in DATABASE_LAYOUTS:
        raise ValueError(f"the database has no table {table}")
    return LAYOUTS[table]


def get_referencing_fields(table: str) -> list[tuple[str, Field]]:
    """Return a (child table, field) pair for each foreign key that references ``table``."""
    return [
        (layout.name, field)
        for layout in DATABASE_LAYOUTS
        for field in layout.references
        if field.parent == table
    ]
