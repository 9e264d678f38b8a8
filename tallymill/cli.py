"""Command-line interface to list and run built-in queries and to run batch and streaming jobs."""

import argparse
import importlib
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.commerce.completed import run_completed_report
from tallymill.commerce.daily_run import DailyRun
from tallymill.formats.migration import Migration, TextDataset
from tallymill.logs.report import analyse_log_files
from tallymill.plans.runlog import FAILED
from tallymill.quality.gate import QualityGateError
from tallymill.retail.etl import run_orders_etl
from tallymill.services.responses import read_landed_calls
from tallymill.services.snapshot import refresh_snapshot
from tallymill.session import build_session
from tallymill.sources.formats import CsvPath, SingleLineCsv, write_files
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.tables import stream_table
from tallymill.streaming.performance import Latency, Throughput
from tallymill.streaming.recent_ticks import MovingAverage, RiskAlerts
from tallymill.streaming.service_alerts import ServiceAlerts
from tallymill.streaming.symbols import SymbolStats
from tallymill.streaming.topics import TickIngest
from tallymill.streaming.windows import PriceSessions, TumblingWindows
from tallymill.taxi.trips import run_trip_preparation
from tallymill.titles.etl import run_cleaning_etl
from tallymill.titles.performance import report_load_performance
from tallymill.warehouse.load import Warehouse
from tallymill.warehouse.staging import FEED_FILES, read_feed_files

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "campaign",
    "commerce",
    "formats",
    "listings",
    "logs",
    "retail",
    "sales",
    "services",
    "streaming",
    "taxi",
    "titles",
    "warehouse",
)

# Streaming jobs that need no extra arguments: name -> (job class, source table).
STREAMS = {
    "tick-ingest": (TickIngest, "price_ticks"),
    "symbol-stats": (SymbolStats, "price_ticks"),
    "tumbling-windows": (TumblingWindows, "price_ticks"),
    "price-sessions": (PriceSessions, "price_ticks"),
    "moving-average": (MovingAverage, "price_ticks"),
    "risk-alerts": (RiskAlerts, "price_ticks"),
    "throughput": (Throughput, "price_ticks"),
    "latency": (Latency, "price_ticks"),
    "service-alerts": (ServiceAlerts, "api_calls"),
}


def find_queries() -> dict[str, Query]:
    """Return the public functions in each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tallymill.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_csv_path(args: argparse.Namespace, arg_name: str) -> CsvPath:
    path = getattr(args, arg_name)
    return SingleLineCsv(path) if arg_name in args.single_line else path


def _load_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a full load of the sales warehouse from a directory containing the four CSV feeds."""
    now = datetime.now(UTC).replace(tzinfo=None)
    feeds = read_feed_files(spark, args.deliveries, now, args.single_line)
    return Warehouse(spark, args.out).load_all(feeds, now.date(), args.run_id)


def _load_night(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a batch of four CSV feeds, keyed by ISO timestamp, into the warehouse exactly once."""
    delivered_at = datetime.fromisoformat(args.delivered_at)
    feeds = read_feed_files(spark, args.deliveries, delivered_at, args.single_line)
    warehouse = Warehouse(spark, args.out)
    staged = warehouse.load_staging(feeds)
    warehouse.load_calendar(datetime.now(UTC).date())
    warehouse.load_night(staged, args.run_id)
    return warehouse.contents()


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage, validate and analyse the three commerce sources for one day."""
    paths = {
        name: _resolve_csv_path(args, name) for name in ("web", "retail", "products")
    }
    run_date = date.fromisoformat(args.day)
    result_df = DailyRun(spark, paths, args.out, run_date).run(args.run_id)
    if result_df.first().status == FAILED:
        raise QualityGateError(f"quality gate failed; see {args.out}/quality_log")
    return result_df


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and publish a CSV export of order lines."""
    return run_orders_etl(
        spark, _resolve_csv_path(args, "export"), args.out, args.run_id
    )


def _report_completed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract completed transactions, then report their revenue and customer counts by city."""
    paths = (
        _resolve_csv_path(args, "transactions"),
        _resolve_csv_path(args, "customers"),
    )
    return run_completed_report(spark, *paths, args.out, args.run_id)


def _prepare_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a CSV of taxi trips and add derived features."""
    return run_trip_preparation(
        spark, _resolve_csv_path(args, "trips"), args.out, args.run_id
    )


def _clean_titles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate, clean and score a CSV catalogue of titles, then report load performance."""
    run_id = args.run_id or uuid.uuid4().hex[:12]
    run_cleaning_etl(
        spark, _resolve_csv_path(args, "catalogue"), args.out, run_id=run_id
    )
    return report_load_performance(spark, args.out, run_id)


def _refresh_countries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge API calls landed as JSON Lines into the country snapshot."""
    return refresh_snapshot(read_landed_calls(spark, args.calls), args.out)


def _analyse_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise plain-text log files and list their error lines."""
    return analyse_log_files(spark, args.logs, args.out)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Back up a raw csv, json or json-array table, convert it to Parquet and verify the output."""
    name = args.table
    dataset = TextDataset(
        name, _resolve_csv_path(args, "path"), args.format, TABLE_SCHEMAS[name]
    )
    return Migration(spark, [dataset], args.out).run(args.run_id)


# Batch jobs: command -> (job function, positional argument names, CSV input names).
JOBS = {
    "load-warehouse": (_load_warehouse, ["deliveries"], list(FEED_FILES)),
    "load-night": (_load_night, ["deliveries", "delivered_at"], list(FEED_FILES)),
    "daily-run": (
        _daily_run,
        ["day", "web", "retail", "products"],
        ["web", "retail", "products"],
    ),
    "load-orders": (_load_orders, ["export"], ["export"]),
    "report-completed": (
        _report_completed,
        ["transactions", "customers"],
        ["transactions", "customers"],
    ),
    "prepare-trips": (_prepare_trips, ["trips"], ["trips"]),
    "clean-titles": (_clean_titles, ["catalogue"], ["catalogue"]),
    "refresh-countries": (_refresh_countries, ["calls"], []),
    "analyse-logs": (_analyse_logs, ["logs"], []),
    "migrate": (_migrate, ["table", "format", "path"], ["path"]),
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = find_queries()[args.name](spark, args.data_dir)
    if args.out:
        write_files(result_df, args.out, args.format)
    else:
        result_df.show(truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, table = STREAMS[args.name]
    job = job_class(spark, args.out)
    stream_df = stream_table(spark, args.data_dir, table)
    if args.every:
        job.start(stream_df, args.every).awaitTermination()
    else:
        job.catch_up(stream_df).show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, *_ = JOBS[args.command]
    job(spark, args).show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each returns.")

    query = subparsers.add_parser(
        "query", help="Run a query over a folder of Parquet tables."
    )
    query.add_argument("name", choices=find_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--out", help="a new folder for the result; without it, rows are shown"
    )
    query.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    query.set_defaults(run=_run_query)

    stream = subparsers.add_parser(
        "stream", help="Start or resume a stream job on a table's files."
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("data_dir")
    stream.add_argument(
        "--out", required=True, help="the folder of the checkpoint and results"
    )
    stream.add_argument(
        "--every", help='keep running at an interval, such as "30 seconds"'
    )
    stream.set_defaults(run=_run_stream)

    for name, (job, arg_names, csv_inputs) in JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for arg_name in arg_names:
            command.add_argument(arg_name)
        command.add_argument(
            "--out", required=True, help="the folder of the job's tables"
        )
        command.add_argument(
            "--run-id", help="repeat it after a failure to continue that run"
        )
        if csv_inputs:
            command.add_argument(
                "--single-line",
                nargs="+",
                default=[],
                choices=csv_inputs,
                help="CSV inputs with no line break in any field, to be read in parallel",
            )
        command.set_defaults(run=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Job exceptions propagate, so the process exits with a non-zero status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in find_queries().items():
            print(f"{name:32} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
    return 0
