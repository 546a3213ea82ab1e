"""Run the warehouse's jobs and reports from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.measures import MEASURES, evaluate
from salesmart.model.calendar import Calendar
from salesmart.model.security import secure_for_user
from salesmart.model.star import Filters, Star
from salesmart.plans import facts, handover, held_orders
from salesmart.plans.dashboard import DATASETS, summarize_datasets, refresh_dashboard
from salesmart.plans.history import backfill_history, repair_stored_history
from salesmart.plans.load import load_warehouse, merge_exports
from salesmart.quality.health import check_warehouse_health
from salesmart.quality.history import audit_customer_history
from salesmart.queries.catalog import all_queries
from salesmart.reports import questions
from salesmart.schemas import CRM_EXTRACTS, FACT_SALES, REPORT_USERS
from salesmart.session import build_session
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import (
    HELD_ORDERS_TABLE,
    HISTORY_TABLE,
    STAR_TABLES,
    Warehouse,
)
from salesmart.streaming.orders import stream_export_files

Arguments = argparse.Namespace

_QUESTION_HANDLERS = {
    "regions": lambda star, args: questions.revenue_margin_by_region(
        star, args.fiscal_year
    ),
    "reps": lambda star, args: questions.top_sales_reps(star, args.top),
    "months": lambda star, _: questions.monthly_revenue_trend(star),
    "segments": lambda star, _: questions.segment_category_performance(star),
    "discounts": lambda star, _: questions.discount_leakage(star),
}


def _load_secured_star(warehouse: Warehouse, args: Arguments) -> Star:
    if not args.as_user:
        return warehouse.star()
    table, user_id = args.as_user
    users = warehouse.spark.read.schema(REPORT_USERS).parquet(table)
    return secure_for_user(warehouse.star(), users, int(user_id))


def _parse_slicers(args: Arguments) -> Filters:
    return {attribute: values for attribute, *values in args.slicer}


def _load_filtered_star(warehouse: Warehouse, args: Arguments) -> Star:
    return _load_secured_star(warehouse, args).slice(_parse_slicers(args))


def setup(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Create the tables. On an existing warehouse, empty the star but keep customer history."""
    warehouse.set_up()
    return warehouse.describe()


def load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run or resume a full load from export files."""
    dimensions = SourceFolder(warehouse.spark, args.dimensions)
    load_warehouse(
        warehouse, args.exports, dimensions, args.date, args.sequence, args.by_header
    )
    return warehouse.read("audit_staging_quality")


def merge(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Add new and restated orders from export files to the stored fact."""
    return (
        merge_exports(warehouse, args.exports, args.by_header)
        .groupBy("load_action")
        .count()
    )


def offer(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge ready-made fact rows, or hold them if any is an orphan; count the lines on hold."""
    held_orders.merge_or_quarantine(
        warehouse, warehouse.spark.read.schema(FACT_SALES).parquet(args.rows)
    )
    return warehouse.read(HELD_ORDERS_TABLE).groupBy("reason").count()


def release(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge the held orders that have become sound, and count the lines still on hold."""
    if args.extracts:
        extracts = warehouse.spark.read.schema(CRM_EXTRACTS).parquet(args.extracts)
        held_orders.add_missing_customers(warehouse, extracts)
    held_orders.release_quarantined_orders(warehouse)
    return warehouse.read(HELD_ORDERS_TABLE).groupBy("reason").count()


def watch(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Stage export files as they land."""
    stream_export_files(warehouse, args.exports, args.every).awaitTermination()
    return warehouse.read("stg_orders_raw").groupBy().count()


def backfill(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Catch customer history up on dated extracts, and audit the result."""
    backfill_history(
        warehouse, warehouse.spark.read.schema(CRM_EXTRACTS).parquet(args.extracts)
    )
    return audit_customer_history(warehouse.read(HISTORY_TABLE))


def audit(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Count what is wrong in the stored fact and customer history."""
    issues = check_warehouse_health(warehouse.star(), warehouse.read(HISTORY_TABLE))
    return issues.orderBy("table_name", "issue")


def repair(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Close the gaps and cut the overlaps in customer history, and show what changed."""
    return repair_stored_history(warehouse)


def compact(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge the files that incremental loads have added to the fact, and list those months."""
    months = facts.compact_fact(warehouse)
    return warehouse.table("fact_sales").scan(months).groupBy("month_key").count()


def restate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Move stored sales to their customer's current region."""
    shifts = facts.restate_regions(warehouse, warehouse.read("dim_customer"))
    return shifts.where("old_region_key != new_region_key")


def import_csv(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace the star with a folder of CSV tables, and show their control totals."""
    handover.load_star_csv(warehouse, args.folder)
    return handover.compute_star_control_totals(warehouse)


def export_csv(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Write the star as CSV tables, and show their control totals."""
    tables = {name: warehouse.read(name) for name in STAR_TABLES}
    handover.export_star_csv(warehouse.spark, tables, args.folder)
    return handover.compute_star_control_totals(warehouse)


def refresh(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Rebuild the dashboard's datasets, or an edition of them for a user or slicers."""
    if (args.as_user or args.slicer) and not args.edition:
        raise SystemExit(
            "name an --edition, so that the full datasets are not replaced"
        )
    prefix = f"{args.edition}_" if args.edition else ""
    refresh_dashboard(warehouse, _load_filtered_star(warehouse, args), prefix)
    return summarize_datasets(warehouse, prefix)


def dataset(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Compute one of the dashboard's datasets, under slicers and a user's access rights."""
    return DATASETS[args.name](_load_filtered_star(warehouse, args))


def ask(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Answer one of the standing business questions, under slicers and a user's access rights."""
    return _QUESTION_HANDLERS[args.question](_load_filtered_star(warehouse, args), args)


def measures(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Evaluate measures at any grouping, under slicers and a user's access rights."""
    report = evaluate(
        _load_secured_star(warehouse, args), args.names, args.by, _parse_slicers(args)
    )
    return report.orderBy(*args.by) if args.by else report


def sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a Spark SQL query on the published tables."""
    for name in warehouse.table_names():
        warehouse.table(name).scan().createOrReplaceTempView(name)
    return warehouse.spark.sql(args.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(name: str, summary: str) -> argparse.ArgumentParser:
        options = commands.add_parser(name, help=summary, description=summary)
        options.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        options.add_argument(
            "--show", type=int, default=40, help="rows to print otherwise"
        )
        return options

    def job(function) -> argparse.ArgumentParser:
        options = command(function.__name__.replace("_", "-"), function.__doc__)
        options.set_defaults(job=function)
        options.add_argument("warehouse", help="root folder of the warehouse")
        options.add_argument(
            "--namespace", help="SQL namespace in which to show its tables"
        )
        options.add_argument(
            "--first-day", type=date.fromisoformat, default=Calendar.start
        )
        options.add_argument(
            "--last-day", type=date.fromisoformat, default=Calendar.end
        )
        options.add_argument(
            "--fiscal-start", type=int, default=Calendar.fiscal_start_month
        )
        return options

    def export_job(function, by_header: bool) -> argparse.ArgumentParser:
        options = job(function)
        options.add_argument("exports", help="folder of CSV order exports")
        switch = argparse.BooleanOptionalAction
        options.add_argument(
            "--by-header", action=switch, default=by_header, help="match by name"
        )
        return options

    def report(function) -> argparse.ArgumentParser:
        options = job(function)
        options.add_argument(
            "--slicer",
            nargs="+",
            action="append",
            default=[],
            metavar=("ATTRIBUTE", "VALUE"),
        )
        options.add_argument("--as-user", nargs=2, metavar=("USERS_TABLE", "USER_ID"))
        return options

    options = command("query", "Run a ready-made query on a folder of source tables.")
    options.add_argument("name", choices=all_queries(), metavar="name")
    options.add_argument("data_dir")

    for function in (setup, audit, repair, compact, restate):
        job(function)
    for function in (import_csv, export_csv):
        job(function).add_argument("folder", help="one CSV file or folder per table")
    export_job(merge, by_header=True)
    job(offer).add_argument("rows", help="Parquet table of fact rows")
    job(release).add_argument(
        "--extracts", help="Parquet table from which to add customers first"
    )
    report(refresh).add_argument(
        "--edition", help="prefix for the names of the stored datasets"
    )
    report(dataset).add_argument("name", choices=DATASETS)
    job(sql).add_argument("statement")
    job(backfill).add_argument("extracts", help="Parquet table of dated customer rows")

    options = export_job(load, by_header=False)
    options.add_argument(
        "dimensions", help="folder with the four dim_<name>.parquet tables"
    )
    options.add_argument("--date", type=date.fromisoformat, required=True)
    options.add_argument(
        "--sequence", type=int, default=1, help="which load of that date"
    )

    options = job(watch)
    options.add_argument("exports", help="folder in which CSV order exports land")
    options.add_argument(
        "--every", help="polling interval; without one, catch up and stop"
    )

    options = report(ask)
    options.add_argument("question", choices=_QUESTION_HANDLERS)
    options.add_argument("--fiscal-year", help="by default the calendar's last")
    options.add_argument("--top", type=int, default=10)

    options = report(measures)
    options.add_argument("names", nargs="+", choices=MEASURES, metavar="measure")
    options.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print or store its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    spark = spark or build_session()
    if args.command == "query":
        result = all_queries()[args.name](spark, args.data_dir)
    else:
        calendar = Calendar(args.first_day, args.last_day, args.fiscal_start)
        warehouse = Warehouse(spark, args.warehouse, calendar, args.namespace)
        if (
            args.job not in (setup, load, import_csv, watch)
            and not warehouse.table_names()
        ):
            raise SystemExit(f"there is no warehouse at {warehouse.root}")
        warehouse.register()
        result = args.job(warehouse, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
