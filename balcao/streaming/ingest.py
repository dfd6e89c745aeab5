"""Exactly-once ingestion of new files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from balcao.sources.feeds import ARRIVED_AT
from balcao.streaming.job import StreamJob


def ingest_job(feed: str) -> StreamJob:
    """Build a job that appends incoming rows, unchanged, to `bronze.<feed>_arrivals`."""
    table = f"bronze.{feed}_arrivals"
    return StreamJob(table, lambda release, batch_df: release.append(table, batch_df))


def sale_arrivals(raw_sales: DataFrame) -> DataFrame:
    """Summarize each load of raw sales: row count, distinct sale count and `sold_at` range."""
    return raw_sales.groupBy(ARRIVED_AT).agg(
        count("*").alias("row_count"),
        count_distinct("sale_id").alias("sale_ids"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
