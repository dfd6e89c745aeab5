"""Customer segmentation: purchase totals, revenue segment and rank of every known customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from balcao.functions.labels import segment_label
from balcao.functions.money import zero_if_null, rounded_mean, to_amount
from balcao.gold.table import GoldTable
from balcao.operators.ranking import global_rank, desc_with_tiebreak
from balcao.silver.customers import CUSTOMERS
from balcao.silver.sales import SALES


def aggregate_purchase_history(sales: DataFrame) -> DataFrame:
    """Aggregate sales by `customer_id` into totals and first and last purchase times.

    `spent` is the exact sum, which may overflow the stored amount type.
    """
    return sales.groupBy("customer_id").agg(
        count("*").alias("purchase_count"),
        F.sum("revenue").alias("spent"),
        rounded_mean("revenue").alias("avg_ticket"),
        F.min("sold_at").alias("first_purchase"),
        F.max("sold_at").alias("last_purchase"),
    )


def join_purchase_history(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Left join purchase history to every known customer and assign a segment, without ranking.

    A total that overflows gives a null `revenue`, but still determines the segment and rank.
    """
    profiles = customers.select(
        "customer_id", "customer_name", "state", "state_name", "region"
    )
    total_spent = zeroifnull("spent")
    return profiles.join(history, "customer_id", "left").withColumns(
        {
            "purchase_count": zeroifnull("purchase_count"),
            "spent": total_spent,
            "revenue": to_amount(total_spent),
            "avg_ticket": zero_if_null("avg_ticket"),
            "segment": segment_label(total_spent),
        }
    )


def compute_customer_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer and join the totals to the customer profiles."""
    return join_purchase_history(customers, aggregate_purchase_history(sales))


def rank_customers(totals: DataFrame) -> DataFrame:
    """Add `revenue_rank` to customer totals."""
    return global_rank(
        totals, desc_with_tiebreak("spent", "customer_id"), "revenue_rank"
    )


def customer_segments(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one ranked row per known customer, excluding sales to unknown customers."""
    return rank_customers(compute_customer_totals(customers, sales))


CUSTOMER_SEGMENTS = GoldTable(
    name="customer_segments",
    inputs=(CUSTOMERS.table, SALES.table),
    build=customer_segments,
    columns="""
        customer_id string COMMENT 'Customer account',
        customer_name string COMMENT 'Name without title, capitalised',
        state string COMMENT 'Two-letter state code',
        state_name string COMMENT 'Name of the state',
        region string COMMENT 'Region of the state',
        purchase_count bigint COMMENT 'Number of sales to the customer',
        revenue decimal(18,2) COMMENT 'Revenue in reais; 0 without purchases',
        avg_ticket decimal(18,2) COMMENT 'Mean revenue per sale, in reais; 0 without purchases',
        first_purchase timestamp_ntz COMMENT 'Time of the earliest sale',
        last_purchase timestamp_ntz COMMENT 'Time of the latest sale',
        segment string COMMENT 'VIP, TOP_TIER or REGULAR, by revenue',
        revenue_rank int COMMENT 'Rank by revenue among all customers; the smaller id wins a tie'
    """,
)
