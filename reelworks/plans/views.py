"""Contact lists, catalogue listings and sales totals. Each query also registers a temp view of the same name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    isnotnull,
    lit,
    sort_array,
    transform,
    when,
)

from reelworks.functions.money import sum_money
from reelworks.functions.text import (
    array_to_text,
    capitalise,
    collect_repeated,
    full_name,
    group_concat,
    join_texts,
)
from reelworks.sources.export import classify_lines, to_typed_rows
from reelworks.sources.layouts import LAYOUTS
from reelworks.sources.tables import Source, Tables, open_tables


def _register_view(name: str, df: DataFrame) -> DataFrame:
    """Register a temp view with ``zip_code`` renamed to ``zip code``, and return the original DataFrame."""
    df.withColumnRenamed("zip_code", "zip code").createOrReplaceTempView(name)
    return df


def actor_info(spark: SparkSession, source: Source) -> DataFrame:
    """List each actor's films as ``Category: title, title, Category: ...``, or null if none is categorised."""
    tables = open_tables(spark, source)
    titles = tables.film_category.join(
        tables.film.select("film_id", "title"), "film_id"
    )
    filmographies = (
        tables.film_actor.join(titles, "film_id")
        .groupBy("actor_id", "category_id", "name")
        .agg(concat("name", lit(": "), group_concat("title")).alias("entry"))
        .groupBy("actor_id")
        .agg(group_concat("entry", distinct=True).alias("film_info"))
    )
    actors = tables.actor.select("actor_id", "first_name", "last_name")
    return _register_view("actor_info", actors.join(filmographies, "actor_id", "left"))


def _build_contact_list(
    contacts: DataFrame, id_column: str, *extra_columns: Column
) -> DataFrame:
    return contacts.select(
        col(id_column).alias("id"),
        full_name().alias("name"),
        "address",
        col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        *extra_columns,
        col("store_id").alias("sid"),
    )


def customer_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return contact details for customers with a known address. ``notes`` is derived from ``activebool``."""
    tables = open_tables(spark, source)
    notes = when(col("activebool"), "active").otherwise("").alias("notes")
    customers = tables.store_customer.join(tables.address, "address_id")
    return _register_view(
        "customer_list", _build_contact_list(customers, "customer_id", notes)
    )


def staff_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return staff contact details from valid, deduplicated export lines, since there is no typed staff table."""
    layouts = [LAYOUTS[name] for name in ("staff", "address", "city", "country")]
    loaded_lines = classify_lines(open_tables(spark, source).dump_line, layouts).where(
        "outcome = 'loaded'"
    )
    staff, address, city, country = (
        to_typed_rows(loaded_lines, layout) for layout in layouts
    )
    staff_with_address = (
        staff.join(address, "address_id")
        .join(city, "city_id")
        .join(country, "country_id")
    )
    return _register_view(
        "staff_list", _build_contact_list(staff_with_address, "staff_id")
    )


def _build_film_catalogue(tables: Tables, actor_name: Column) -> DataFrame:
    actors_by_film = (
        tables.film_actor.join(
            tables.actor.select("actor_id", actor_name.alias("actor")), "actor_id"
        )
        .groupBy("film_id")
        .agg(sort_array(collect_list("actor")).alias("cast"))
    )
    categories = tables.film_category.groupBy("film_id", "name").agg(
        count("*").cast("int").alias("namesakes")
    )
    actors = join_texts(
        flatten(transform("cast", lambda actor: array_repeat(actor, "namesakes")))
    )
    return (
        tables.film.join(actors_by_film, "film_id")
        .join(categories, "film_id")
        .select(
            "film_id",
            "title",
            "description",
            "name",
            "rental_rate",
            "length",
            "rating",
            actors,
        )
        .toDF(
            "fid",
            "title",
            "description",
            "category",
            "price",
            "length",
            "rating",
            "actors",
        )
    )


def film_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per film and category name, with price and actors. Films without actors are excluded.

    Categories with the same name are merged into one row, which repeats each actor once per category.
    """
    return _register_view(
        "film_list", _build_film_catalogue(open_tables(spark, source), full_name())
    )


def nicer_but_slower_film_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``film_list`` with actors' first and last names capitalised and concatenated without a space."""
    name = concat(capitalise("first_name"), capitalise("last_name"))
    return _register_view(
        "nicer_but_slower_film_list",
        _build_film_catalogue(open_tables(spark, source), name),
    )


def get_payments_with_inventory(tables: Tables) -> DataFrame:
    """Join payments to the rented copy's ``film_id`` and ``store_id``, dropping those with no rental or copy match."""
    rentals = tables.rental.select("rental_id", "inventory_id")
    return tables.payment.join(rentals, "rental_id").join(
        tables.inventory, "inventory_id"
    )


def get_store_labels(tables: Tables) -> DataFrame:
    """Return the location label (``store``) and ``manager`` name for each store with a known address."""
    return tables.store.join(tables.address, "address_id").select(
        "store_id",
        "city",
        "country",
        concat("city", lit(","), "country").alias("store"),
        full_name("manager_first_name", "manager_last_name").alias("manager"),
    )


def sales_by_film_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category name, highest first. A payment counts in full in each of its film's categories."""
    tables = open_tables(spark, source)
    sales = (
        get_payments_with_inventory(tables)
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
        .join(tables.film.select("film_id"), "film_id")
        .join(tables.film_category, "film_id")
        .groupBy(col("name").alias("category"))
        .agg(sum_money("amount").alias("total_sales"))
    )
    return _register_view(
        "sales_by_film_category", sales.orderBy(desc("total_sales"), "category")
    )


def sales_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by the store that owns the rented copy, which may differ from the customer's home store."""
    tables = open_tables(spark, source)
    sales = (
        get_payments_with_inventory(tables)
        .groupBy("store_id")
        .agg(sum_money("amount").alias("total_sales"))
        .join(get_store_labels(tables), "store_id")
        .orderBy("country", "city", "store_id")
    )
    return _register_view(
        "sales_by_store", sales.select("store_id", "store", "manager", "total_sales")
    )


def household_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate the emails for each postal address, with and without duplicates.

    Emails are pre-aggregated into counts, so only distinct values are collected.
    """
    has_email = isnotnull("email")
    households = (
        open_tables(spark, source)
        .store_customer.groupBy("address_id", "email")
        .count()
        .groupBy("address_id")
        .agg(
            F.sum("count").alias("customers"),
            join_texts(collect_repeated("email", "count", has_email)).alias("emails"),
            group_concat("email").alias("distinct_emails"),
        )
    )
    return _register_view("household_emails", households)


def film_features(spark: SparkSession, source: Source) -> DataFrame:
    """Serialise each film's special features as a brace-delimited string for consumers without array support."""
    films = open_tables(spark, source).film
    return _register_view(
        "film_features",
        films.select(
            "film_id", array_to_text("special_features").alias("features_text")
        ),
    )


VIEWS = (
    actor_info,
    customer_list,
    film_features,
    film_list,
    household_emails,
    nicer_but_slower_film_list,
    sales_by_film_category,
    sales_by_store,
    staff_list,
)
