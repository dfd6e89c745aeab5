"""Dry runs of the jobs on a feed folder. Each uses a temporary warehouse and returns a summary."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from balcao.gold.customer_segments import CUSTOMER_SEGMENTS
from balcao.gold.sales_by_time import SALES_BY_TIME
from balcao.plans import bronze
from balcao.plans.refresh import full_refresh, silver_refresh
from balcao.plans.update import daily_update
from balcao.reports import snapshots
from balcao.session import literal_table
from balcao.silver.layer import refresh_silver, stage_silver
from balcao.sources.feeds import FeedFolder
from balcao.sources.warehouse import Warehouse

# Dry runs use a fixed timestamp so that their results are comparable.
FIXED_REFRESH_TIME = datetime(2026, 2, 1, 6)


def ingest_bronze(spark: SparkSession, feed_path: str) -> DataFrame:
    """Ingest the four feeds into bronze unchanged and return row and null counts per column."""
    warehouse = Warehouse.scratch(spark)
    bronze.ingest_bronze(warehouse, FeedFolder(spark, feed_path).as_delivered)
    return bronze.profile_bronze(warehouse.snapshot())


def silver_refresh_job(spark: SparkSession, feed_path: str) -> DataFrame:
    """Refresh and validate the four silver tables, then audit them."""
    return silver_refresh(
        Warehouse.scratch(spark), FeedFolder(spark, feed_path).export
    ).summary


def full_refresh_job(spark: SparkSession, feed_path: str) -> DataFrame:
    """Run the full pipeline from feed files to report snapshots and return each step's status."""
    return full_refresh(
        Warehouse.scratch(spark), FeedFolder(spark, feed_path), FIXED_REFRESH_TIME
    ).summary
