"""Command-line interface with one subcommand per job. Failed jobs exit with an error message."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from balcao.gold.sales_by_time import SALES_BY_TIME
from balcao.plans.bronze import bronze_load, bronze_table, ingest_bronze, profile_bronze
from balcao.plans.catalog import catalog_refresh
from balcao.plans.refresh import full_refresh, silver_refresh
from balcao.plans.result import JobFailedError, JobResult
from balcao.plans.resume import RefreshAttempt
from balcao.plans.update import daily_update
from balcao.quality.audits import FULL_AUDIT, SILVER_AUDIT, run_audit
from balcao.quality.change_log import log_changes
from balcao.quality.rules import QualityError
from balcao.queries import all_queries
from balcao.reports.commercial import Selection, filtered_charts
from balcao.reports.snapshots import refresh_reports
from balcao.session import build_session
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.sales import SALES
from balcao.sources.catalog import Namespace
from balcao.sources.feeds import FEEDS, FeedFolder, Load
from balcao.sources.warehouse import MissingTableError, Warehouse
from balcao.streaming import ingest, monitor, quotes, sales, undercuts
from balcao.streaming.landing import read_landing

_MAX_DISPLAY_ROWS = 40

# Maps each streaming job name to its factory and input feeds.
_STREAMS = {
    "ingest-sales": (lambda: ingest.ingest_job(SALES.name), ["sales"]),
    "current-sales": (sales.current_sales_job, ["sales"]),
    "hourly-sales": (sales.hourly_sales_job, ["sales"]),
    "buyer-totals": (sales.buyer_totals_job, ["sales"]),
    "quality-monitor": (monitor.quality_monitor_job, ["sales"]),
    "price-positions": (quotes.price_positions_job, ["quotes"]),
    "suspect-quotes": (quotes.suspect_quotes_job, ["quotes"]),
    "undercut-sales": (undercuts.undercut_sales_job, ["sales", "quotes"]),
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--feeds": {"required": True, "help": "folder that holds the feed files"},
    "--from-feeds": {
        "dest": "feeds",
        "help": "read this feed folder instead of bronze",
    },
    "--aliases": {
        "type": Path,
        "help": "JSON file that maps our names to those in the feeds",
    },
    "--strict-times": {
        "action": "store_true",
        "help": "stop on an unreadable quote time",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "UTC time to stamp reports with; default now",
    },
    "--run-id": {
        "required": True,
        "help": "give the same id again to resume a stopped run",
    },
    "--silver-only": {"action": "store_true", "help": "leave out the checks of gold"},
    "--prefix": {
        "default": "",
        "help": "put this in front of each catalog database's name",
    },
    "--bronze": {
        "nargs": len(FEEDS),
        "metavar": tuple(feed.upper() for feed in FEEDS),
        "default": [bronze_table(feed) for feed in FEEDS],
        "help": "the catalog tables that hold the feeds; default bronze.products and so on",
    },
    "--old": {"required": True, "help": "feed folder of the earlier export"},
    "--channel": {
        "action": "append",
        "default": [],
        "help": "show this channel; may be repeated",
    },
    "--from": {
        "dest": "first_date",
        "type": date.fromisoformat,
        "help": "first date to show",
    },
    "--to": {
        "dest": "last_date",
        "type": date.fromisoformat,
        "help": "last date to show",
    },
    "--sales": {"help": "landing folder of sales files"},
    "--quotes": {"help": "landing folder of quote files"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '10 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.run(build_session(), options)
    except (JobFailedError, QualityError, MissingTableError) as exc:
        sys.exit(str(exc))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="balcao", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    target_flags = ("--warehouse", "--prefix")
    feed_flags = (*target_flags, "--feeds", "--aliases")
    add_command("refresh", _run_refresh, *feed_flags, "--at", "--strict-times")
    add_command("update", _run_update, *feed_flags, "--at")
    add_command("ingest", _run_ingest, *feed_flags)
    bronze_flags = (*target_flags, "--from-feeds", "--aliases")
    add_command("refresh-silver", _run_refresh_silver, *bronze_flags, "--strict-times")
    add_command("resume", _run_resume, *bronze_flags, "--run-id")
    add_command(
        "refresh-catalog", _run_refresh_catalog, *target_flags, "--bronze", "--aliases"
    )
    add_command("changes", _run_changes, *feed_flags, "--old")
    add_command("audit", _run_audit, "--warehouse", "--silver-only")
    add_command("reports", _run_reports, *target_flags, "--at")
    add_command(
        "commercial",
        _run_commercial_report,
        "--warehouse",
        "--channel",
        "--from",
        "--to",
        "--output",
    )
    add_command("register", _run_register, *target_flags)
    stream_flags = ("--sales", "--quotes", "--every", "--files-per-batch")
    add_command("stream", _run_stream, *target_flags, *stream_flags).add_argument(
        "job", choices=_STREAMS
    )
    query_parser = add_command("query", _run_query, "--feeds", "--output")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in all_queries().items()
    )
    return parser


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a full refresh, from feed files to reports."""
    warehouse = _warehouse(spark, options)
    feeds = _get_feed_folder(spark, options)
    _report_result(full_refresh(warehouse, feeds, options.at, options.strict_times))


def _run_update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge incremental feed updates into silver and gold, then audit and refresh reports."""
    updates = _get_feed_folder(spark, options).updates
    _report_result(daily_update(_warehouse(spark, options), updates, options.at))


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the four feeds into bronze tables."""
    warehouse = _warehouse(spark, options)
    ingest_bronze(warehouse, _get_feed_folder(spark, options).as_delivered)
    _show(profile_bronze(warehouse.snapshot()))


def _run_refresh_silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the silver tables, applying data quality rules, then audit them."""
    warehouse = _warehouse(spark, options)
    _report_result(
        silver_refresh(
            warehouse, _load_bronze(warehouse, options), options.strict_times
        )
    )


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build silver and gold, skipping steps already completed under the same run ID."""
    warehouse = _warehouse(spark, options)
    _show(
        RefreshAttempt(warehouse, options.run_id).finish(
            _load_bronze(warehouse, options)
        )
    )


def _run_refresh_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver and gold from bronze tables that are already in the catalog."""
    tables = dict(zip(FEEDS, options.bronze, strict=True))
    namespace = Namespace(options.prefix)
    _report_result(
        catalog_refresh(
            spark, tables, namespace, options.warehouse, _load_aliases(options)
        )
    )


def _run_changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Log the silver rows inserted, updated or deleted between two exports."""
    old_feeds = FeedFolder(spark, options.old, _load_aliases(options))
    new_feeds = _get_feed_folder(spark, options)
    changes = log_changes(
        _warehouse(spark, options), old_feeds.export, new_feeds.export
    )
    _show(
        changes.groupBy("table_name", "change_type").agg(
            {"*": "count", "revenue_change": "sum"}
        )
    )


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run data quality checks on the warehouse tables."""
    checks = SILVER_AUDIT if options.silver_only else FULL_AUDIT
    audit = run_audit(Warehouse(spark, options.warehouse).snapshot(), checks)
    _show(audit.report)
    audit.assert_passed()


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the report snapshots from the gold tables."""
    refresh = refresh_reports(_warehouse(spark, options), options.at)
    _report_result(JobResult(refresh.summary(spark), refresh.problems))


def _run_commercial_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Output the commercial report's chart data from gold, filtered by channel and date range."""
    sales_by_time = Warehouse(spark, options.warehouse).read(SALES_BY_TIME.table)
    selection = Selection(options.channel, options.first_date, options.last_date)
    _write_or_show(
        filtered_charts(sales_by_time, selection).orderBy("chart", "label"), options
    )


def _run_register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register all published tables, not just silver and gold, as views that jobs keep in sync."""
    views = Namespace(options.prefix).register(
        Warehouse(spark, options.warehouse).snapshot()
    )
    print(*views, sep="\n")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on landing folders, indefinitely or until the backlog is processed."""
    job_factory, inputs = _STREAMS[options.job]
    if missing := [f"--{name}" for name in inputs if not getattr(options, name)]:
        sys.exit(f"The {options.job} job needs {' and '.join(missing)}")
    columns = {
        "sales": FEEDS[SALES.name].update_columns,
        "quotes": FEEDS[QUOTES.name].columns,
    }
    streams = [
        read_landing(
            spark, getattr(options, name), columns[name], options.files_per_batch
        )
        for name in inputs
    ]
    warehouse = _warehouse(spark, options)
    job_factory().start(warehouse, *streams, interval=options.every).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query directly on a feed folder."""
    _write_or_show(all_queries()[options.name](spark, options.feeds), options)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    """Return a warehouse that refreshes its catalog views on every publish."""
    return Warehouse(
        spark, options.warehouse, on_publish=Namespace(options.prefix).keep_current
    )


def _load_aliases(options: argparse.Namespace) -> dict[str, str]:
    return (
        json.loads(options.aliases.read_text(encoding="utf-8"))
        if options.aliases
        else {}
    )


def _get_feed_folder(spark: SparkSession, options: argparse.Namespace) -> FeedFolder:
    return FeedFolder(spark, options.feeds, _load_aliases(options))


def _load_bronze(warehouse: Warehouse, options: argparse.Namespace) -> Load:
    if options.feeds:
        return _get_feed_folder(warehouse.spark, options).export
    return bronze_load(warehouse.snapshot())


def _report_result(result: JobResult) -> None:
    _show(result.summary)
    result.raise_on_failure()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
