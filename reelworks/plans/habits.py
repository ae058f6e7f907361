"""Customer rental behaviour: first and last films, time between visits, and favourite actors and categories."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    sort_array,
    struct,
)

from reelworks.functions.temporal import day_of, truncate_to_hour, seconds_between
from reelworks.functions.text import collect_repeated, full_name
from reelworks.operators.joins import with_placeholder_children
from reelworks.operators.ranking import top_k_frequent_ids, top_k
from reelworks.operators.sizing import materialise_for_size_stats
from reelworks.operators.skew import (
    SkewedGroups,
    SizedJoin,
    repartition_if_large,
    sized_join,
)
from reelworks.plans.facts import (
    find_skewed_customers,
    get_inventory_with_film,
    get_rentals_with_payments,
    watch_counts,
)
from reelworks.sources.tables import Source, Tables, open_tables


def with_film(rentals: DataFrame, tables: Tables, *film_columns: str) -> DataFrame:
    """Add ``film_id`` and film columns to rentals from ``tables``, all null if the inventory item or film is unknown."""
    inventory_join = SizedJoin(tables.rental, tables.inventory, ["inventory_id"])
    return inventory_join.join(
        rentals, get_inventory_with_film(tables, *film_columns), "left"
    )


def rental_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per rental and payment, with the film title. Unpaid rentals get one row with null revenue."""
    tables = open_tables(spark, source)
    payments = tables.payment.selectExpr("rental_id", "payment_id", "amount AS revenue")
    rentals_with_title = with_film(tables.rental, tables, "title")
    return rentals_with_title.join(
        with_placeholder_children(payments, tables.rental, "rental_id"), "rental_id"
    ).select(
        "rental_id",
        "payment_id",
        "customer_id",
        day_of("rental_date").alias("rental_date"),
        col("rental_date").alias("rental_datetime"),
        "revenue",
        col("title").alias("film_name"),
    )


def customer_key_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last rental timestamp and date for each customer with rentals."""
    return (
        open_tables(spark, source)
        .rental.groupBy("customer_id")
        .agg(
            F.min("rental_date").alias("first_rental_datetime"),
            F.max("rental_date").alias("last_rental_datetime"),
        )
        .withColumns(
            {
                f"{prefix}_rental_date": day_of(f"{prefix}_rental_datetime")
                for prefix in ("first", "last")
            }
        )
    )


def get_first_and_last_checkouts(rentals: DataFrame, key_dates: DataFrame) -> DataFrame:
    """Return the rentals made at their customer's first or last rental timestamp, with both timestamps.

    The timestamp is part of the join key, so a skewed customer's rentals are spread across partitions.
    """
    time_columns = ("first_rental_datetime", "last_rental_datetime")
    checkouts = key_dates.select(
        "customer_id", *time_columns, explode(array_distinct(array(*time_columns)))
    )
    return sized_join(
        rentals,
        checkouts.toDF("customer_id", *time_columns, "rental_date"),
        ["customer_id", "rental_date"],
    )


def get_first_and_last_titles(checkouts: DataFrame) -> DataFrame:
    """Collect the sorted titles of each customer's first and last checkout, once per payment or once if unpaid."""
    title_arrays = (
        collect_repeated(
            "title", "payments", expr(f"rental_date = {prefix}_rental_datetime")
        ).alias(f"{prefix}_titles")
        for prefix in ("first", "last")
    )
    return checkouts.groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental_datetime"),
        F.max("rental_date").alias("last_rental_datetime"),
        *title_arrays,
    )


def first_last_rental_films(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's first and last rental timestamps, with all titles rented at those times."""
    tables = open_tables(spark, source)
    rentals = tables.rental.select(
        "rental_id", "rental_date", "inventory_id", "customer_id"
    )
    checkouts = materialise_for_size_stats(
        get_first_and_last_checkouts(
            rentals, materialise_for_size_stats(customer_key_dates(spark, tables))
        )
    )
    return get_first_and_last_titles(
        with_film(
            get_rentals_with_payments(tables.replace(rental=checkouts)), tables, "title"
        )
    )


def time_between_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean and maximum gap between visits, in seconds, for customers with at least two visits.

    The gaps sum to the time from first to last visit, which gives the mean. For skewed customers, gaps
    are computed within each hour and then between hours, so no single task sorts all of their visits.
    """
    rentals = open_tables(spark, source).rental.select("customer_id", "rental_date")

    def aggregate_in_one_stage(df: DataFrame) -> DataFrame:
        return _merge_spans(
            _build_visit_spans(df.repartition("customer_id")), "customer_id"
        )

    def aggregate_in_two_stages(df: DataFrame) -> DataFrame:
        hourly_spans = _merge_spans(
            _build_visit_spans(df).withColumn("hour", truncate_to_hour("first")),
            "customer_id",
            "hour",
        )
        return _merge_spans(hourly_spans, "customer_id")

    span_seconds = seconds_between(col("first"), col("last")).cast("double")
    return (
        find_skewed_customers(rentals)
        .split(rentals, ordinary=aggregate_in_one_stage, hot=aggregate_in_two_stages)
        .where("visits > 1")
        .select(
            "customer_id",
            "visits",
            (span_seconds / (col("visits") - 1)).alias("avg_time_seconds"),
            col("longest").cast("double").alias("max_time_seconds"),
        )
    )


def _build_visit_spans(rentals: DataFrame) -> DataFrame:
    """Build a single-visit span with a null gap for each distinct customer and rental timestamp."""
    span_exprs = (
        "rental_date AS first",
        "rental_date AS last",
        "1L AS visits",
        "NULL AS longest",
    )
    return rentals.distinct().selectExpr("customer_id", *span_exprs)


def _merge_spans(spans: DataFrame, *group_columns: str) -> DataFrame:
    """Merge each group's disjoint spans into one, keeping the longest gap within or between them."""
    previous_end = lag("last").over(Window.partitionBy(*group_columns).orderBy("first"))
    return (
        spans.withColumn("pause", seconds_between(previous_end, col("first")))
        .groupBy(*group_columns)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("visits").alias("visits"),
            F.max(greatest("longest", "pause")).alias("longest"),
        )
    )


def build_film_tags(**tags_by_kind: DataFrame) -> DataFrame:
    """Return one row per film with an id array per tag kind. Each keyword supplies ``film_id`` and ``id`` rows."""
    tag_dfs = (
        tags.select("film_id", struct("id").alias(kind))
        for kind, tags in tags_by_kind.items()
    )
    all_tags = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tag_dfs
    )
    id_arrays = (collect_list(kind)["id"].alias(kind) for kind in tags_by_kind)
    return materialise_for_size_stats(
        repartition_if_large(all_tags, ["film_id"]).groupBy("film_id").agg(*id_arrays)
    )


def get_top_tags_per_customer(
    rentals: DataFrame,
    tags: DataFrame,
    skewed_customers: SkewedGroups,
    k: int,
    include_untagged: bool = True,
) -> DataFrame:
    """Return the ``k`` most rented tags per customer and ``kind``, as ``place``, ``id`` and ``appearances``.

    ``tags`` is the output of ``build_film_tags``. A null id is counted but ranks last in ties. With
    ``include_untagged``, a rental with no tag of a given kind counts toward the null id.
    Tag ids are joined as arrays. For skewed customers, they are exploded only once per customer and film.
    ``rentals`` is read more than once, so it should be materialised or cheap to compute.
    """
    if k < 1:
        raise ValueError(f"a list length must be at least 1, not {k}")
    kinds = tags.drop("film_id").columns
    ids_by_kind = inline(
        array(
            *(struct(lit(kind).alias("kind"), col(kind).alias("ids")) for kind in kinds)
        )
    )
    tag_join = SizedJoin(rentals, tags, ["film_id"])

    def join_tags(df: DataFrame) -> DataFrame:
        non_empty_arrays = {
            kind: expr(f"if(size({kind}) > 0, {kind}, array(NULL))") for kind in kinds
        }
        return (
            tag_join.join(df, tags, "left" if include_untagged else "inner")
            .withColumns(non_empty_arrays)
            .drop("film_id")
        )

    def rank_from_arrays(df: DataFrame) -> DataFrame:
        id_arrays = (
            sort_array(flatten(collect_list(kind))).alias(kind) for kind in kinds
        )
        customer_tags = (
            skewed_customers.gather(join_tags(df))
            .groupBy("customer_id")
            .agg(*id_arrays)
        )
        return top_k_frequent_ids(customer_tags.select("customer_id", ids_by_kind), k)

    def rank_from_exploded_rows(df: DataFrame) -> DataFrame:
        tag_counts = (
            join_tags(tag_join.per_key(df, watch_counts))
            .select("customer_id", "rentals", ids_by_kind)
            .withColumn("id", explode("ids"))
            .groupBy("customer_id", "kind", "id")
            .agg(F.sum("rentals").alias("appearances"))
        )
        return top_k(
            tag_counts,
            ["customer_id", "kind"],
            [desc("appearances"), asc_nulls_last("id")],
            k,
        )

    return skewed_customers.split(
        rentals.select("customer_id", "film_id"),
        ordinary=rank_from_arrays,
        hot=rank_from_exploded_rows,
    )


def get_film_actor_ids(tables: Tables) -> DataFrame:
    """Return ``film_id`` and actor ``id`` pairs. The ``id`` is null for unknown actors."""
    known_actors = (
        tables.actor.select("actor_id").distinct().withColumn("id", col("actor_id"))
    )
    return SizedJoin(tables.film_actor, tables.actor, ["actor_id"]).join(
        tables.film_actor, known_actors, "left"
    )


def get_film_category_ids(tables: Tables) -> DataFrame:
    """Return ``film_id`` and category ``id`` pairs."""
    return tables.film_category.withColumnRenamed("category_id", "id")


def get_actor_names(tables: Tables) -> DataFrame:
    """Return each actor's ``id`` and full ``name``."""
    return tables.actor.select(col("actor_id").alias("id"), full_name().alias("name"))


def get_category_names(tables: Tables) -> DataFrame:
    """Return each category's ``id`` and ``name``, taking the minimum name if there are several."""
    return get_film_category_ids(tables).groupBy("id").agg(F.min("name").alias("name"))


def _get_top_tags_with_names(
    tables: Tables, tags: DataFrame, tag_names: DataFrame, k: int
) -> DataFrame:
    rentals = materialise_for_size_stats(
        with_film(tables.rental, tables).select("customer_id", "film_id")
    )
    return get_top_tags_per_customer(
        rentals, tags, find_skewed_customers(tables.rental), k
    ).join(tag_names, "id", "left")


def favourite_actors(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return each customer's top ``k`` actors by rental count. Actors who share a name are ranked separately.

    Unknown actors and films with no actors are grouped under a single null entry.
    """
    tables = open_tables(spark, source)
    actors = _get_top_tags_with_names(
        tables,
        build_film_tags(actors=get_film_actor_ids(tables)),
        get_actor_names(tables),
        k,
    )
    return actors.selectExpr(
        "customer_id", "place", "id AS actor_id", "name AS actor_name", "appearances"
    )


def favourite_categories(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return each customer's top ``k`` categories by rental count. Categories that share a name are ranked separately.

    Films with no category are grouped under a null entry.
    """
    tables = open_tables(spark, source)
    categories = _get_top_tags_with_names(
        tables,
        build_film_tags(categories=get_film_category_ids(tables)),
        get_category_names(tables),
        k,
    )
    return categories.selectExpr(
        "customer_id", "place", "id AS category_id", "name AS category", "appearances"
    )
