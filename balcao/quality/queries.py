"""Audits and quality diagnostics of a feed folder. Findings are returned and logged, not raised."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from balcao.gold.sales_by_time import sales_by_time
from balcao.incremental.upsert import build_updated_view
from balcao.operators.joins import union_all
from balcao.quality import catalog, diagnostics
from balcao.quality.audits import FULL_AUDIT, SILVER_AUDIT, run_audit
from balcao.quality.change_log import log_changes
from balcao.quality.checks import Check
from balcao.quality.quarantine import quarantine, quarantine_table
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.layer import SilverViews, stage_silver
from balcao.silver.sales import SALES
from balcao.sources.feeds import FeedFolder
from balcao.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)


def silver_audit(spark: SparkSession, feed_path: str) -> DataFrame:
    """Run the six silver checks: unique keys, the revenue formula and unregistered products."""
    release = Warehouse.scratch(spark).begin()
    stage_silver(release, FeedFolder(spark, feed_path).export)
    return _audit(release, SILVER_AUDIT)


def expectation_metrics(spark: SparkSession, feed_path: str) -> DataFrame:
    """Count violations of each quality rule in the export, with and without updates."""
    feeds = FeedFolder(spark, feed_path)
    loaders = {"export": feeds.export, "with_updates": feeds.with_updates}
    return union_all(
        diagnostics.expectation_metrics(SilverViews(load_feed)).select(
            lit(name).alias("load_name"), "*"
        )
        for name, load_feed in loaders.items()
    )


def duplicate_keys(spark: SparkSession, feed_path: str) -> DataFrame:
    """Return duplicate keys per raw feed, distinguishing exact from conflicting duplicates."""
    return diagnostics.duplicate_keys(FeedFolder(spark, feed_path).export)


def unreadable_quote_times(spark: SparkSession, feed_path: str) -> DataFrame:
    """Count unparseable quote timestamps by competitor and format pattern."""
    return diagnostics.unreadable_quote_times(
        FeedFolder(spark, feed_path).with_updates(QUOTES.name)
    )


def label_variants(spark: SparkSession, feed_path: str) -> DataFrame:
    """Return non-canonical spellings of categories, brands, countries, channels and competitors."""
    return diagnostics.label_variants(FeedFolder(spark, feed_path).with_updates)


def uncommented_columns(spark: SparkSession, feed_path: str) -> DataFrame:
    """Return gold columns that have no comment in the company's column catalog."""
    return catalog.uncommented_columns(FeedFolder(spark, feed_path).column_catalog())


def rejected_sale_updates(spark: SparkSession, feed_path: str) -> DataFrame:
    """Quarantine sale updates that would fail a refresh and return them with the violated rules."""
    with Warehouse.scratch(spark).begin() as release:
        quarantine(release, SALES, FeedFolder(spark, feed_path).updates(SALES.name))
    rejected_df = release.read(quarantine_table(SALES))
    return rejected_df.select("sale_id", "arrived_at", "broken_rules", "broken_count")


def orphan_references(spark: SparkSession, feed_path: str) -> DataFrame:
    """Return product and customer IDs that are still orphaned after updates, with their revenue."""
    silver = SilverViews(FeedFolder(spark, feed_path).with_updates)
    return diagnostics.orphan_references(
        silver.sales, silver.quotes, silver.products, silver.customers
    )


def sales_before_listing(spark: SparkSession, feed_path: str) -> DataFrame:
    """Summarize sales that predate each product's creation."""
    silver = SilverViews.for_joins(spark, feed_path)
    return diagnostics.sales_before_listing(silver.sales, silver.products)


def revenue_reconciliation_by_day(spark: SparkSession, feed_path: str) -> DataFrame:
    """Return dates and channels where the export's `sales_by_time` differs from updated sales."""
    feeds = FeedFolder(spark, feed_path)
    sales = SilverViews(feeds.export).sales
    updated_sales = build_updated_view(SALES, sales, feeds.updates(SALES.name))
    return diagnostics.reconcile_by_day(sales_by_time(sales), updated_sales)


def refresh_change_log(spark: SparkSession, feed_path: str) -> DataFrame:
    """Return the silver inserts, deletes and column-level updates from the next full export."""
    feeds = FeedFolder(spark, feed_path)
    return log_changes(Warehouse.scratch(spark), feeds.export, feeds.with_updates)


def _audit(release: Release, checks: Sequence[Check]) -> DataFrame:
    """Publish and audit the tables, ignoring rule violations so that the audit covers every row."""
    release.publish()
    audit = run_audit(release.warehouse.snapshot(), checks)
    if audit.problems:
        log.error("; ".join(audit.problems))
    return audit.report
