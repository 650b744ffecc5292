"""The command line. Results are printed, or written as Parquet with --output."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.catalog import QUERIES
from tillhouse.loading.ingest import refresh_staging, refresh_staging_checked
from tillhouse.plans.cleansing import cleanse_and_load
from tillhouse.plans.corrections import apply_corrections
from tillhouse.plans.deploy import deploy, row_counts
from tillhouse.plans.end_to_end import run_end_to_end
from tillhouse.plans.recovery import retry_quarantine
from tillhouse.plans.strict import strict_load
from tillhouse.plans.summary import refresh_summary
from tillhouse.plans.transform import transform
from tillhouse.plans.upkeep import compact, list_unreferenced_folders
from tillhouse.quality.suite import run_checks
from tillhouse.reports.publishing import (
    export_sales,
    layer_totals,
    publish_layers,
    publish_tables,
    publish_views,
)
from tillhouse.schema import FEEDS, PRODUCT_FEED, SALES_FEED, STAGING_TABLES, TABLES
from tillhouse.session import build_session, create_literal_dataframe
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads, monitors, revenue
from tillhouse.streaming.runner import read_staged

BINDINGS = {
    "names": Delivery.by_declared_names,
    "names-with-defaults": partial(Delivery.by_declared_names, defaults=True),
    "position": Delivery.by_position,
}
STREAMS = {
    "sales": (SALES_FEED, loads.load_sales),
    "products": (PRODUCT_FEED, loads.upsert_products),
    "daily-revenue": (SALES_FEED, revenue.daily_store_revenue),
    "rolling-revenue": (SALES_FEED, revenue.rolling_state_revenue),
    "hourly-quality": (SALES_FEED, monitors.hourly_quality),
    "upload-sessions": (SALES_FEED, monitors.upload_sessions),
}
COMPACTABLE_TABLES = TABLES | {
    table.name: table
    for feed in FEEDS
    for table in (feed.quarantine, loads.get_raw_table(feed))
}


class Refused(Exception):
    """A command turned input away. It still has a result to show."""

    def __init__(self, result: DataFrame):
        self.result = result


def _run(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage a folder of CSV files, load it and run the quality checks."""
    return run_end_to_end(warehouse.spark, args.delivery, warehouse.root)


def _deploy(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create the tables that are absent."""
    if args.adopt:
        Snapshot(warehouse.spark, args.adopt).working_copy(warehouse.root)
    deploy(warehouse, args.reset)
    return row_counts(warehouse.current())


def _stage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replace the staging tables with a folder of CSV files."""
    if args.by == "checked-headers":
        staged = refresh_staging_checked(warehouse, args.delivery)
    else:
        staged = refresh_staging(warehouse, args.delivery, binding=BINDINGS[args.by])
    counts = row_counts(warehouse.current(), [table.name for table in STAGING_TABLES])
    if staged.errors:
        raise Refused(counts)
    return counts


def _load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the staging tables into the star schema."""
    if not (args.strict or args.cleanse):
        return transform(warehouse, resume=args.resume, lineage=args.lineage)
    findings = cleanse_and_load(warehouse) if args.cleanse else strict_load(warehouse)
    if not findings.first().committed:
        raise Refused(findings)
    return findings


def _retry(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Load the quarantined sales whose product, store or day has arrived since."""
    return retry_quarantine(warehouse)


def _correct(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Post reversing and replacing sales for the stored ones that were staged again with other figures."""
    return apply_corrections(warehouse)


def _check(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Run the quality checks and log them."""
    return run_checks(warehouse)


def _summarise(warehouse: Warehouse, args: Namespace) -> None:
    """Bring the table monthly_summary up to date."""
    refresh_summary(warehouse, args.rebuild)


def _export(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Write the flat sales extract, and list its monthly folders."""
    return create_literal_dataframe(
        warehouse.spark, zip(export_sales(warehouse)), "folder string"
    )


def _compact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rewrite a table as few files, and list the folders that no table uses any more."""
    compact(warehouse, COMPACTABLE_TABLES[args.table])
    return create_literal_dataframe(
        warehouse.spark,
        zip(list_unreferenced_folders(warehouse)),
        "superseded_folder string",
    )


def _publish(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Name the tables and reports in Spark's catalog, in the layers staging, dw and report."""
    publish_layers(warehouse.spark, warehouse.root)
    return layer_totals(warehouse.spark)


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL on the tables and the report views, with or without the names of their layers."""
    publish_layers(warehouse.spark, warehouse.root)
    tables = Snapshot(warehouse.spark, warehouse.root)
    publish_tables(tables)
    publish_views(tables)
    return warehouse.spark.sql(args.statement)


def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a named query on a warehouse or an export, changing neither."""
    return QUERIES[args.name](warehouse.spark, warehouse.root)


def _stream(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Follow a folder of staged Parquet files, keep one table current, and list any sales batches out of order."""
    feed, start = STREAMS[args.job]
    start(
        warehouse, read_staged(warehouse.spark, feed, args.source), args.every
    ).awaitTermination()
    has_late_batches = (
        start is loads.load_sales and loads.LATE_BATCHES.name in warehouse
    )
    return warehouse[loads.LATE_BATCHES.name] if has_late_batches else None


def _land(warehouse: Warehouse, args: Namespace) -> None:
    """Follow a folder of CSV sales files, and append each once to the table raw_sales."""
    deploy(warehouse)
    loads.ingest_files(
        warehouse, args.source, every=args.every, load=args.load
    ).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Warehouse, Namespace], DataFrame | None],
    ) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.add_argument("warehouse", help="the warehouse's folder")
        sub.add_argument(
            "--output", metavar="FOLDER", help="write the result to this new folder"
        )
        sub.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        sub.set_defaults(action=action)
        return sub

    command(_run).add_argument("delivery", help="a folder of CSV files")
    start = command(_deploy).add_mutually_exclusive_group()
    start.add_argument("--reset", action="store_true", help="start every table empty")
    start.add_argument(
        "--adopt",
        metavar="FOLDER",
        help="start from the tables in an export or another warehouse",
    )
    stage = command(_stage)
    stage.add_argument("delivery", help="a folder of CSV files")
    stage.add_argument(
        "--by",
        choices=[*BINDINGS, "checked-headers"],
        default="names",
        help="how to bind the fields",
    )
    manner = command(_load).add_mutually_exclusive_group()
    manner.add_argument(
        "--strict",
        action="store_true",
        help="load nothing if any row breaks a constraint",
    )
    manner.add_argument(
        "--resume",
        action="store_true",
        help="leave out the loads that already finished",
    )
    manner.add_argument(
        "--cleanse",
        action="store_true",
        help="build the clean layer, and load that strictly",
    )
    manner.add_argument(
        "--lineage",
        action="store_true",
        help="record the outcome of each line of the delivery",
    )
    command(_retry)
    command(_correct)
    command(_check)
    command(_summarise).add_argument(
        "--rebuild", action="store_true", help="sum all sales again"
    )
    command(_export)
    command(_compact).add_argument("table", choices=COMPACTABLE_TABLES)
    command(_publish)
    command(_sql).add_argument("statement")
    command(_query).add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    stream, land = command(_stream), command(_land)
    stream.add_argument("job", choices=STREAMS)
    land.add_argument(
        "--load", action="store_true", help="also load the records into the fact table"
    )
    for follower in (stream, land):
        follower.add_argument("source", help="the folder to follow")
        follower.add_argument(
            "--every",
            help='keep running at an interval such as "1 minute"; else catch up and stop',
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it refused a file or a batch."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result, status = (
            args.action(Warehouse(build_session(), args.warehouse), args),
            0,
        )
    except Refused as refusal:
        result, status = refusal.result, 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return status
