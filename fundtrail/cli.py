"""Run the jobs and named queries from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from fundtrail.jobs import dashboard, exports, ingest, refresh, report
from fundtrail.jobs.year_files import import_years
from fundtrail.operators import awards, pages
from fundtrail.operators.views import (
    BASIC_STYLE,
    DEFAULT_PAGE_SIZE,
    GRID_STYLE,
    NUMBER_SORT_COLUMNS,
    TEXT_SORT_COLUMNS,
    View,
)
from fundtrail.plans.catalog import discover_queries
from fundtrail.schema import KINDS, TRANSACTIONS
from fundtrail.session import build_session
from fundtrail.sources import landing, year_files
from fundtrail.sources.extract_store import ExtractStore
from fundtrail.sources.report_files import write_overview
from fundtrail.sources.store import DataNotLoadedError
from fundtrail.sources.tables import read_ledger, read_table, stream_table
from fundtrail.streaming.awards import track_awards
from fundtrail.streaming.expiration import track_expiration
from fundtrail.streaming.extracts import ingest_as_ready, ingest_landed_as_ready
from fundtrail.streaming.monthly import track_monthly_totals

_OPTIONS = {
    "--input": dict(required=True, help="folder to read from"),
    "--store": dict(required=True, help="folder of the yearly store"),
    "--report": dict(required=True, help="folder of the JSON report"),
    "--output": dict(required=True, help="folder to write into"),
    "--loose": dict(
        action="store_true",
        help="the input holds files named like x_fy2024_awards.zip, not tables",
    ),
    "--kind": dict(choices=KINDS, default=TRANSACTIONS, help="kind of download"),
    "--kinds": dict(
        choices=KINDS,
        nargs="+",
        default=KINDS,
        help="kinds of download (default: both)",
    ),
    "--programs": dict(
        nargs="+",
        default=(),
        metavar="CODE",
        help="program codes to keep (default: all)",
    ),
    "--years": dict(
        nargs="+",
        type=int,
        default=(),
        metavar="YEAR",
        help="fiscal years (default: all)",
    ),
    "--as-of": dict(
        type=datetime.fromisoformat,
        help="awards that ended before this are expired (default: now)",
    ),
    "--source": dict(
        default=report.DEFAULT_SOURCE, help="label for the report's metadata"
    ),
    "--compression": dict(
        metavar="CODEC",
        help="compress the transactions, such as with gzip (default: plain)",
    ),
    "--stages": dict(
        choices=dashboard.STAGES,
        nargs="+",
        default=dashboard.STAGES,
        help="default: all",
    ),
    "--every": dict(
        metavar="INTERVAL",
        help="keep running, such as '1 minute' (default: stop when caught up)",
    ),
    "--columns": dict(
        nargs="+", default=(), metavar="NAME", help="columns to write (default: all)"
    ),
    "--search": dict(help="text to look for"),
    "--style": dict(
        choices=(BASIC_STYLE, GRID_STYLE),
        default=BASIC_STYLE,
        help="search names, cities and ids, or all columns",
    ),
    "--states": dict(
        nargs="+", default=(), metavar="CODE", help="recipient states (default: all)"
    ),
    "--status": dict(
        choices=("unspent", "fullyspent"),
        help="with the basic style, keep only such awards",
    ),
    "--sort": dict(
        choices=NUMBER_SORT_COLUMNS + TEXT_SORT_COLUMNS,
        default="unspent",
        help="column to sort by",
    ),
    "--ascending": dict(action="store_true", help="lowest first"),
    "--page": dict(type=int, default=1, help="page number, from 1"),
    "--rows": dict(type=int, default=DEFAULT_PAGE_SIZE, help="rows to print"),
    "--save": dict(
        metavar="PATH",
        help="write the whole result as Parquet to this new path instead of printing",
    ),
    "name": dict(
        choices=sorted(discover_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
}


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load downloaded extracts into the yearly store, or finish a load that stopped."""
    ingest_filter = ingest.IngestFilter(args.programs, args.kinds, args.years)
    if args.loose:
        files = landing.read_landed_files(spark, args.input)
        store = ExtractStore(spark, args.store)
        requests = landing.infer_requests(files)
        ingest.load_extracts(files, requests, store, ingest_filter)
        ingest.log_years(store, requests, ingest_filter)
    else:
        ingest.ingest(spark, args.input, args.store, ingest_filter)


def _run_import_years(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of yearly Parquet files, named like x_fy2024_awards.parquet, into the yearly store."""
    import_years(
        year_files.list_parquet_files(spark, args.input), args.store, args.kind
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Write the JSON report from the stored years, and its small sections once more as a single document."""
    options = dict(years=args.years, source=args.source, compression=args.compression)
    report.build_report(
        spark,
        f"{args.store}/{args.kind}",
        args.report,
        args.as_of or datetime.now(),
        **options,
    )
    write_overview(spark, args.report)


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Go from extracts to store, report and award table."""
    options = dict(
        programs=args.programs, years=args.years, kind=args.kind, stages=args.stages
    )
    dashboard.run_dashboard(
        spark, args.input, args.output, args.as_of or datetime.now(), **options
    )


def _run_browse(spark: SparkSession, args: Namespace) -> None:
    """Print one page of the report's awards."""
    view = View(
        page_style=args.style,
        search_text=args.search,
        states=args.states,
        fiscal_years=args.years,
        spend_status=args.status,
        sort_column=args.sort,
        sort_descending=not args.ascending,
        page_number=args.page,
        page_size=args.rows,
    )
    page = pages.pages(dashboard.awards_from_report(spark, args.report), [view])
    awards.listing(page, keep=["position"]).orderBy("position").show(
        args.rows, truncate=False
    )


def _run_export_awards(spark: SparkSession, args: Namespace) -> None:
    """Write the report's awards as CSV, formatted for reading."""
    exports.export_listing(
        dashboard.awards_from_report(spark, args.report), args.output, args.columns
    )


def _run_export_requested(spark: SparkSession, args: Namespace) -> None:
    """Cut one CSV extract per download request out of the ledger."""
    requests = read_table(spark, args.input, "download_requests")
    exports.export_requested(
        read_ledger(spark, args.input), requests, args.output, args.columns
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the years that were downloaded again, and update the award status table."""
    store = refresh.get_ledger_table(spark, args.store)
    refresh.seed_years(store, read_ledger(spark, args.input))
    refresh.apply_downloads(
        store, read_table(spark, args.input, "refetched_transactions")
    )
    changes = refresh.sync_award_status(
        refresh.get_status_table(spark, f"{args.store}/award_status"), store.read()
    )
    changes.groupBy("change").count().show()


def _run_stream_extracts(spark: SparkSession, args: Namespace) -> None:
    """Load extracts as they land."""
    ingest_filter = ingest.IngestFilter(args.programs, args.kinds, args.years)
    start_stream = ingest_landed_as_ready if args.loose else ingest_as_ready
    start_stream(spark, args.input, args.store, ingest_filter, args.every).wait()


def _run_stream_monthly(spark: SparkSession, args: Namespace) -> None:
    """Keep monthly totals current while transactions arrive."""
    transactions = stream_table(spark, args.input, "award_transactions")
    track_monthly_totals(transactions, args.output, args.every).wait()


def _run_stream_awards(spark: SparkSession, args: Namespace) -> None:
    """Keep one current row per award while transactions arrive."""
    track_awards(
        stream_table(spark, args.input, "award_transactions"), args.output, args.every
    ).wait()


def _run_stream_expiration(spark: SparkSession, args: Namespace) -> None:
    """Keep the report of unspent money current while years are downloaded again."""
    downloads = stream_table(spark, args.input, "refetched_transactions")
    track_expiration(
        read_ledger(spark, args.input), downloads, args.output, args.every
    ).wait()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    result = discover_queries()[args.name](spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows)


_COMMANDS = {
    "ingest": (_run_ingest, "--input --store --loose --kinds --programs --years"),
    "import-years": (_run_import_years, "--input --store --kind"),
    "report": (
        _run_report,
        "--store --report --kind --years --as-of --source --compression",
    ),
    "dashboard": (
        _run_dashboard,
        "--input --output --kind --programs --years --as-of --stages",
    ),
    "browse": (
        _run_browse,
        "--report --search --style --states --years --status --sort --ascending --page --rows",
    ),
    "export-awards": (_run_export_awards, "--report --output --columns"),
    "export-requested": (_run_export_requested, "--input --output --columns"),
    "refresh": (_run_refresh, "--input --store"),
    "stream-extracts": (
        _run_stream_extracts,
        "--input --store --loose --kinds --programs --years --every",
    ),
    "stream-monthly": (_run_stream_monthly, "--input --output --every"),
    "stream-awards": (_run_stream_awards, "--input --output --every"),
    "stream-expiration": (_run_stream_expiration, "--input --output --every"),
    "query": (_run_query, "name --input --rows --save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundtrail", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, else local)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fundtrail").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except DataNotLoadedError as error:
        raise SystemExit(str(error)) from error
