"""Command-line interface: ``python -m reelworks <job> [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation
from functools import partial
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelworks.models import customers, tastes
from reelworks.operators.constraints import ConstraintViolation, require_no_violations
from reelworks.plans import (
    audits,
    billing,
    catalogue,
    corentals,
    exporting,
    habits,
    inserts,
    lifecycle,
    loads,
    maintenance,
    popularity,
    recommendations,
    references,
    restore,
    rewards,
    routines,
    spend,
    stock,
    tiers,
    views,
)
from reelworks.session import build_session
from reelworks.sources.export import read_export_files
from reelworks.sources.published import published_tables
from reelworks.sources.scratch import scratch_scope
from reelworks.sources.tables import Tables
from reelworks.sources.warehouse import Warehouse
from reelworks.streaming import ingest, totals, unpaid
from reelworks.streaming import lifecycle as lifecycle_streams
from reelworks.streaming import stock as stock_streams

JOBS: tuple[Callable[..., DataFrame | StreamingQuery], ...] = (
    restore.restore_database,
    restore.restore_and_build_results,
    restore.load_table,
    restore.dump_malformed_lines,
    exporting.export_database,
    inserts.checked_payment_load,
    inserts.open_staff_accounts,
    references.purge_database,
    references.rekey_database,
    audits.check_primary_key,
    audits.check_unique,
    audits.check_foreign_key,
    audits.check_columns,
    audits.reference_audit,
    popularity.top_films_by_category,
    popularity.film_popularity,
    popularity.approx_distinct_renters,
    spend.customer_monthly_value,
    spend.trimmed_customer_value,
    spend.approx_trimmed_customer_value,
    recommendations.film_recommendations,
    recommendations.refresh_recommendations,
    recommendations.withdraw_rented_recommendations,
    recommendations.weighted_films,
    recommendations.in_stock_recommendations,
    recommendations.actor_based_recommendations,
    recommendations.recommendation_backtest,
    recommendations.watched_films,
    recommendations.category_affinity,
    recommendations.unwatched_film_counts,
    corentals.films_rented_together,
    corentals.corental_recommendations,
    corentals.film_centrality,
    corentals.film_bundles,
    corentals.similar_customers,
    lifecycle.customer_lifecycle,
    lifecycle.refresh_lifecycle,
    lifecycle.rebuild_lifecycle,
    lifecycle.refresh_tiers,
    lifecycle.changed_customers,
    lifecycle.lifecycle_drift,
    tiers.first_30_days_revenue,
    tiers.lifetime_revenue,
    tiers.customer_value_tier,
    tiers.approx_value_tier_cuts,
    tiers.tier_cohort_retention,
    habits.rental_detail,
    habits.customer_key_dates,
    habits.first_last_rental_films,
    habits.time_between_rentals,
    habits.favourite_actors,
    habits.favourite_categories,
    *views.VIEWS,
    routines.sql,
    routines.copies_out_report,
    stock.inventory_in_stock,
    stock.inventory_held_by_customer,
    stock.film_in_stock,
    stock.film_not_in_stock,
    stock.overlapping_rentals,
    stock.film_stockouts,
    stock.copy_utilisation,
    billing.get_customer_balance,
    billing.month_end_balances,
    billing.customer_ledger,
    billing.receivables_ageing,
    billing.rental_payment_reconciliation,
    billing.overdue_rentals,
    rewards.rewards_report,
    rewards.rewards_history,
    loads.hourly_rental_load,
    loads.rental_feed_rejects,
    loads.load_order_audit,
    catalogue.add_new_films,
    catalogue.search_vector,
    catalogue.search_catalogue,
    catalogue.film_search,
    maintenance.number_export_rentals,
    maintenance.deactivate_lapsed_customers,
    maintenance.renumber_customers,
    maintenance.delete_deactivated_customers,
    maintenance.delete_rows,
    maintenance.save_watched_films,
    maintenance.append_daily_takings,
    lifecycle_streams.lifecycle_stream,
    lifecycle_streams.hourly_load_and_refresh,
    ingest.export_files_stream,
    totals.hourly_rentals_stream,
    totals.top_films_stream,
    totals.sales_by_store_stream,
    totals.customer_balance_stream,
    stock_streams.stock_stream,
    unpaid.unpaid_rentals_stream,
    tastes.learned_recommendations,
    customers.lifetime_value_model,
    customers.churn_model,
    customers.customer_segments,
)

# Options that together locate a job's ``source`` tables.
_SOURCE_OPTIONS = {
    "source": "folder of <table>.parquet",
    "database": "catalog database to read the tables from, in place of a folder",
    "published": "target of earlier jobs, such as a restore; the tables that it has are read from there",
    "export_files": "folder of export text files to use as dump_line",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``JOBS``, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="reelworks", description="Rental analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        if "source" in signature.parameters:
            for name, help_text in _SOURCE_OPTIONS.items():
                subparser.add_argument(_flag(name), help=help_text)
        for name, parameter in signature.parameters.items():
            if name != "spark" and name not in _SOURCE_OPTIONS:
                subparser.add_argument(_flag(name), **_get_argument_options(parameter))
        if signature.return_annotation is DataFrame:
            group = subparser.add_mutually_exclusive_group()
            group.add_argument(
                "--output",
                help="new folder to write the result to; by default some rows are shown",
            )
            group.add_argument(
                "--expect-empty",
                action="store_true",
                help="fail if the result has any row",
            )
    return parser


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"invalid amount: {text!r}") from None


def _get_argument_options(param: inspect.Parameter) -> dict:
    """Derive ``add_argument`` options from a job parameter's annotation. Unions use their first type."""
    arg_type = (
        get_args(param.annotation)[0]
        if isinstance(param.annotation, UnionType)
        else param.annotation
    )
    if arg_type is bool:
        return {"action": "store_true"}
    kwargs = {}
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"], arg_type = "+", get_args(arg_type)[0]
    kwargs["type"] = {int: int, float: float, Decimal: _amount}.get(arg_type, str)
    # Require a target; otherwise the job would publish to a scratch location the user couldn't find afterwards.
    if param.default is param.empty or param.name == "target":
        return kwargs | {"required": True}
    return kwargs | {"default": param.default, "help": "default: %(default)s"}


def _open_source(spark: SparkSession, options: argparse.Namespace) -> Tables:
    tables = Tables(spark, options.source, options.database)
    if options.published:
        warehouse = Warehouse(spark, options.published)
        if not warehouse.version():
            raise LookupError(f"nothing has been published at {options.published}")
        tables = published_tables(warehouse.snapshot(), tables)
    if options.export_files:
        tables = tables.replace(
            dump_line=read_export_files(spark, options.export_files)
        )
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exit with status 1 on a rejected write or failed audit, and 2 on a usage error."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if "source" in options and not any(
        getattr(options, name) for name in _SOURCE_OPTIONS
    ):
        parser.error(
            f"say where the tables are, with {' or '.join(map(_flag, _SOURCE_OPTIONS))}"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            _handle_result(_run_job(spark, options), options)
    except ConstraintViolation as violation:
        parser.exit(1, f"{violation}\n")
    except (LookupError, ValueError) as error:
        # Jobs raise exactly these two types for invalid arguments. A subclass, such as KeyError, indicates a bug.
        if type(error) not in (LookupError, ValueError):
            raise
        parser.error(str(error))


def _run_job(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | StreamingQuery:
    signature = inspect.signature(options.job)
    job_kwargs = {
        name: getattr(options, name) for name in signature.parameters if name != "spark"
    }
    if "source" in job_kwargs:
        job_kwargs["source"] = _open_source(spark, options)
        if signature.return_annotation is StreamingQuery:
            job_kwargs["source"] = partial(_open_source, spark, options)
    return options.job(spark, **job_kwargs)


def _handle_result(
    result: DataFrame | StreamingQuery, options: argparse.Namespace
) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.expect_empty:
        require_no_violations(result, options.job.__name__)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
