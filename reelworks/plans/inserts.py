"""Insert rows into the restored database, applying its defaults, column and key constraints, and id sequences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, lit, when

from reelworks.concurrency import run_concurrently
from reelworks.functions.temporal import HISTORY_END, TimestampLike, get_run_timestamp
from reelworks.operators.joins import prefilter_by_keys
from reelworks.operators.mutations import fill_defaults
from reelworks.operators.ranking import first_per_group
from reelworks.plans.catalogue import with_current_terms
from reelworks.plans.restore import restore_missing
from reelworks.sources.export import parse_lines, cast_fields, to_typed_rows
from reelworks.sources.layouts import (
    COLUMN_DEFAULTS,
    FIRST_YEAR,
    LAST_YEAR,
    RATINGS,
    Field,
    TableLayout,
    get_database_layout,
)
from reelworks.sources.ledger import Ledger
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, open_tables
from reelworks.sources.warehouse import Transaction, publishing


def insert_rows(txn: Transaction, table: str, df: DataFrame, now: Column) -> DataFrame:
    """Append the rows that satisfy a database table's constraints, and return each input row's ``outcome``.

    ``df`` has a unique ``line_id``, which defines the row order, and a subset of the table's columns.
    Omitted columns get their defaults, and a null id gets the next value of the table's sequence. An extra
    column, such as a file name, distinguishes otherwise identical rows. Rows flagged ``malformed`` are rejected.

    The outcome is the first that applies: malformed, not_null, length, rating, year, unknown_<parent>,
    duplicate (of a stored or earlier key), inserted. Rejected rows are quarantined in ``<table>_rejects``
    until a rerun accepts them. Reruns are idempotent: previously inserted rows keep their outcome and id.
    """
    layout = get_database_layout(table)
    primary_key = layout.key
    existing_rows = _read_stored_rows(txn, layout)
    ledger = Ledger(txn, f"{table}_inserts", table)
    defaults = COLUMN_DEFAULTS.get(table, {}) | {"last_update": now, "create_date": now}
    column_values = defaults | {name: col(name) for name in df.columns}
    typed_columns = {
        field.name: lit(column_values.get(field.name)).cast(field.type)
        for field in layout.fields
    }
    validated = materialise(
        _with_first_violation(txn, layout, ledger.recall(df).withColumns(typed_columns))
    )

    accepted = validated.where("fault IS NULL AND issued_id IS NULL")
    for key_columns in filter(None, (primary_key, list(layout.unique))):
        accepted = materialise(
            _deduplicate_new_rows(accepted, existing_rows, key_columns)
        )
    inserts = accepted.where(isnotnull(primary_key[0]))
    if layout.key_width == 1:
        inserts = inserts.unionByName(
            ledger.issue(
                accepted.where(isnull(primary_key[0])),
                primary_key[0],
                ["line_id"],
                existing_rows,
                validated,
            )
        )

    issued_id = coalesce("issued_id", "new_id")
    outcome = when(issued_id.isNotNull(), "inserted").otherwise(
        coalesce("fault", lit("duplicate"))
    )
    results = validated.join(
        inserts.select("request", col(primary_key[0]).alias("new_id")),
        "request",
        "left",
    )
    results = results.withColumns(
        {"outcome": outcome, primary_key[0]: coalesce(issued_id, primary_key[0])}
    )
    outcomes, *_ = run_concurrently(
        txn.spark,
        lambda: txn.replace(
            f"{table}_inserts",
            results.select("line_id", "request", "given", "outcome", *typed_columns),
        ),
        lambda: txn.append(
            table,
            with_current_terms(
                txn, table, fill_defaults(inserts, existing_rows.schema, {})
            ),
        ),
        lambda: ledger.record(inserts, primary_key[0]),
    )
    _update_quarantine(
        txn, f"{table}_rejects", outcomes.select("request", "given", "outcome")
    )
    return outcomes.drop("request", "given")


def _read_stored_rows(txn: Transaction, layout: TableLayout) -> DataFrame:
    txn.declare(layout.name, layout.schema, layout.key)
    return txn.read(layout.name)


def _update_quarantine(
    txn: Transaction, quarantine_table: str, outcomes: DataFrame
) -> None:
    txn.declare(quarantine_table, outcomes.schema, ["request"])
    is_inserted = col("outcome") == "inserted"
    resolved_rejects = outcomes.where(is_inserted).join(
        txn.read(quarantine_table), "request", "semi"
    )
    txn.upsert(
        quarantine_table,
        outcomes.where(~is_inserted).union(resolved_rejects),
        remove=is_inserted,
    )


def _with_first_violation(
    txn: Transaction, layout: TableLayout, requests: DataFrame
) -> DataFrame:
    """Add a ``fault`` column with each row's first row-level or foreign key violation."""
    auto_increment_columns = layout.key if layout.key_width == 1 else []
    violations = (
        [when(col("malformed"), "malformed")] if "malformed" in requests.columns else []
    )
    required_fields = (
        field
        for field in layout.fields
        if not field.nullable and field.name not in auto_increment_columns
    )
    violations += [when(isnull(field.name), "not_null") for field in required_fields]
    violations += [
        _domain_violation(field)
        for field in layout.fields
        if field.max_length or field.domain
    ]
    joined = requests
    for field in layout.references:
        parent_keys = (
            txn.read(field.parent)
            .select(get_database_layout(field.parent).id_column)
            .toDF(field.name)
        )
        parent_lookup = prefilter_by_keys(
            parent_keys, requests, [field.name]
        ).withColumn(f"has_{field.parent}", lit(True))
        joined = joined.join(parent_lookup, field.name, "left")
        violations.append(
            when(isnull(f"has_{field.parent}"), f"unknown_{field.parent}")
        )
    return joined.select(*requests.columns, coalesce(*violations).alias("fault"))


def _domain_violation(field: Field) -> Column:
    value = col(field.name)
    if field.max_length:
        return when(length(value) > field.max_length, "length")
    is_valid = (
        value.isin(*RATINGS)
        if field.domain == "rating"
        else value.between(FIRST_YEAR, LAST_YEAR)
    )
    return when(~is_valid, field.domain)


def _deduplicate_new_rows(
    df: DataFrame, existing_rows: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Keep the first row per key, dropping keys that already exist. Rows with no id yet are always kept."""
    deduplicated = first_per_group(
        df.dropna(subset=key_columns), key_columns, ["line_id"]
    )
    new_rows = deduplicated.join(
        prefilter_by_keys(existing_rows.select(key_columns), df, key_columns),
        key_columns,
        "anti",
    )
    return new_rows.unionByName(df.where(isnull(key_columns[0])))


def checked_payment_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the export's payment lines into the stored payment table, and return each line's outcome.

    A payment must reference an existing customer, staff member and rental. Parent tables missing from the
    target are restored from the same export first. See ``insert_rows`` for ids, outcomes and reruns.
    """
    layout = get_database_layout("payment")
    lines = open_tables(spark, source).dump_line
    typed_columns = (
        when(~col("malformed"), value).alias(name)
        for name, value in cast_fields(layout).items()
    )
    malformed_values = when(col("malformed"), col("values")).alias("values")
    with publishing(spark, target) as txn:
        restore_missing(txn, lines, [field.parent for field in layout.references])
        payments = parse_lines(lines, [layout]).select(
            "line_id", "file_name", "malformed", malformed_values, *typed_columns
        )
        return insert_rows(txn, "payment", payments, get_run_timestamp(spark))


def open_staff_accounts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: TimestampLike | None = None,
) -> DataFrame:
    """Insert a customer for each well-formed staff line in the export, and return each line's outcome.

    The store, names, email and address come from the staff line. Rejected rows get no id or defaults. If the
    customer or address table is missing from the target, it is restored from the same export first.
    """
    staff_layout = get_database_layout("staff")
    lines = open_tables(spark, source).dump_line
    input_columns = [
        "line_id",
        "file_name",
        "store_id",
        "first_name",
        "last_name",
        "email",
        "address_id",
    ]
    with publishing(spark, target) as txn:
        restore_missing(txn, lines, ["customer", "address"])
        accounts = to_typed_rows(
            parse_lines(lines, [staff_layout]), staff_layout, "line_id", "file_name"
        ).select(input_columns)
        outcomes = insert_rows(txn, "customer", accounts, get_run_timestamp(spark, now))
    defaulted_columns = ("activebool", "create_date", "last_update")
    return outcomes.withColumns(
        {
            name: when(col("outcome") == "inserted", col(name))
            for name in defaulted_columns
        }
    )


def open_staff_accounts_at_history_end(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Run ``open_staff_accounts`` with ``now`` fixed at ``HISTORY_END`` for reproducible results."""
    return open_staff_accounts(spark, source, now=HISTORY_END)
