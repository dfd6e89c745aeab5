"""Full refresh jobs for the silver layer and for the end-to-end pipeline."""

from datetime import datetime

from balcao.gold.layer import GOLD_TABLES, stage_gold
from balcao.incremental.price_history import reconcile_price_history
from balcao.plans.bronze import bronze_load, bronze_table, ingest_bronze
from balcao.plans.progress import Progress
from balcao.plans.result import JobResult
from balcao.quality.audits import SILVER_AUDIT, run_audit
from balcao.session import literal_table, run_concurrently
from balcao.silver.layer import ENTITIES, refresh_silver
from balcao.sources.feeds import FEEDS, FeedFolder, Load
from balcao.sources.warehouse import Warehouse


def silver_refresh(
    warehouse: Warehouse, load_feed: Load, strict_times: bool = False
) -> JobResult:
    """Refresh and validate the four silver tables, then audit them if they were published.

    The summary has one row per table, with its raw, cleaned, failed and warned row counts.
    """
    refresh, raw_counts = run_concurrently(
        warehouse.spark,
        lambda: refresh_silver(
            warehouse, load_feed, strict_times, reconcile_price_history
        ),
        lambda: {feed: load_feed(feed).count() for feed in FEEDS},
    )
    if refresh.published:
        errors = run_audit(warehouse.snapshot(), SILVER_AUDIT).problems
        status = "AUDIT_FAILED" if errors else "SUCCEEDED"
    else:
        errors, status = refresh.problems, "REFRESH_FAILED"

    validation_results = {
        feed: staged.verdict for feed, staged in refresh.candidates.items()
    }
    rows = [
        (
            feed,
            raw_counts[feed],
            result.row_count,
            result.failed_rows,
            result.warned_rows,
            status,
        )
        for feed, result in validation_results.items()
    ]
    schema = (
        "table_name string, bronze_rows bigint, silver_rows bigint, failed_rows bigint, "
        "warned_rows bigint, job_status string"
    )
    return JobResult(literal_table(warehouse.spark, rows, schema), errors)


def full_refresh(
    warehouse: Warehouse,
    feeds: FeedFolder,
    refreshed_at: datetime | None = None,
    strict_times: bool = False,
) -> JobResult:
    """Ingest the feeds, build and audit silver and gold, then refresh the reports.

    A FAIL rule violation stops the job before silver is published, and a failed audit stops it
    before the reports change. The summary has one row per step: DONE, FAILED or SKIPPED.
    """
    bronze_tables = [bronze_table(feed) for feed in FEEDS]
    silver_gold_tables = [definition.table for definition in (*ENTITIES, *GOLD_TABLES)]
    progress = Progress(warehouse, bronze_tables + silver_gold_tables)

    ingest_bronze(warehouse, feeds.as_delivered)
    progress.record(bronze_tables)

    load_feed = bronze_load(warehouse.snapshot())
    silver = refresh_silver(warehouse, load_feed, strict_times, reconcile_price_history)
    if silver.published:
        with warehouse.begin() as release:
            stage_gold(release)
        progress.record(silver_gold_tables)
        progress.audit_then_report(refreshed_at)
    else:
        failed_tables = [
            t.table for t in silver.candidates.values() if t.verdict.failed_rows
        ]
        progress.record(failed_tables, silver.problems)
    return progress.result()
