"""Customer success report: customer segments, locations and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from balcao import policy
from balcao.functions.money import AMOUNT_TYPE, divide_to_cents, total
from balcao.operators.ranking import top_by_rank
from balcao.reports.commercial import revenue_by

TOP_CUSTOMERS = 10


def customer_kpis(segments: DataFrame) -> DataFrame:
    """Return one row with customer and VIP counts, overall average ticket and the top customer."""
    # The minimum of this struct is the rank 1 customer, which avoids ranking the table.
    # A total that overflows is null and sorts first.
    sort_key = struct(
        -col("revenue"),
        isnull("customer_id"),
        "customer_id",
        "customer_name",
        "revenue",
    )
    avg_ticket = divide_to_cents(total("revenue"), F.sum("purchase_count"))
    return segments.agg(
        count("*").alias("customer_count"),
        count_if(col("segment") == policy.VIP).alias("vip_count"),
        avg_ticket.cast(AMOUNT_TYPE).alias("avg_ticket"),
        F.min(sort_key)["customer_id"].alias("top_customer_id"),
        F.min(sort_key)["customer_name"].alias("top_customer_name"),
        F.min(sort_key)["revenue"].alias("top_customer_revenue"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Count customers by segment."""
    return segments.groupBy("segment").agg(count("*").alias("customer_count"))


def revenue_by_region(segments: DataFrame) -> DataFrame:
    """Sum revenue by customer region."""
    return revenue_by(segments, "region")


def top_customers(segments: DataFrame, k: int | None = TOP_CUSTOMERS) -> DataFrame:
    """Return the top k customers by revenue."""
    return top_by_rank(segments, "revenue_rank", k).select(
        "customer_id",
        "customer_name",
        "state",
        "segment",
        "purchase_count",
        "revenue",
        "revenue_rank",
    )


def customer_detail(segments: DataFrame) -> DataFrame:
    """Return each customer's location, segment and purchase totals."""
    return segments.select(
        "customer_id",
        "customer_name",
        "state_name",
        "region",
        "segment",
        "purchase_count",
        "revenue",
        "avg_ticket",
        "last_purchase",
    )
