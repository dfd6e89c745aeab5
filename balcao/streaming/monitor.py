"""Data quality checks on each incoming sales load, before it is used in a refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from balcao import policy
from balcao.quality import checks
from balcao.quality.rules import passes_rules
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES, flag_sales
from balcao.sources.feeds import ARRIVED_AT
from balcao.sources.warehouse import Release
from balcao.streaming.job import StreamJob

LOAD_QUALITY = "live.load_quality"


def quality_monitor_job() -> StreamJob:
    """Build a job that maintains quality counts and a pass/fail status per sales update load."""
    return StreamJob(LOAD_QUALITY, _update_load_quality)


def _update_load_quality(release: Release, batch_df: DataFrame) -> None:
    metrics = {
        "row_count": count("*"),
        "failed_rows": count_if(~passes_rules(SALES.rules)),
        "unregistered_rows": count_if(~col("product_registered")),
        "before_listing_rows": count_if("sold_before_listing"),
    }
    sales = flag_sales(SALES.each_row(batch_df), release.read(PRODUCTS.table))
    counts = sales.groupBy(ARRIVED_AT).agg(
        *(c.alias(name) for name, c in metrics.items())
    )
    # A load may span micro-batches, so accumulate its counts before evaluating the status.
    if LOAD_QUALITY in release.tables:
        combined = counts.unionByName(release.read(LOAD_QUALITY).drop("status"))
        counts = combined.groupBy(ARRIVED_AT).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
    fail_condition = expr(
        f"failed_rows > 0 OR unregistered_rows * 100 >= row_count * {policy.MAX_UNREGISTERED_PCT}"
    )
    status = when(fail_condition, checks.FAIL).otherwise(checks.PASS)
    release.write(LOAD_QUALITY, counts.withColumn("status", status))
