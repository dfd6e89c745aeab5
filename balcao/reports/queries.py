"""Queries that compute each report dataset directly from a feed folder.

Each query computes only the part of a gold table that it needs. For example, top-k queries
skip ranking the full table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao import policy
from balcao.gold.customer_segments import compute_customer_totals
from balcao.gold.price_competitiveness import compute_market_positions
from balcao.gold.sales_by_product import compute_product_totals
from balcao.gold.sales_by_time import sales_by_time
from balcao.operators.ranking import desc_with_tiebreak, top_by_measure
from balcao.reports import commercial, customer_success, pricing
from balcao.reports.commercial import Selection
from balcao.silver.layer import SilverViews

ONLINE_HOLIDAY_SEASON = Selection(
    (policy.ONLINE,), date(2025, 11, 1), date(2025, 12, 31)
)


def sales_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return total revenue and the overall, online and in-store sale counts."""
    return commercial.sales_kpis(_by_time(spark, location))


def revenue_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Sum revenue by sales channel."""
    return commercial.revenue_by_channel(_by_time(spark, location))


def revenue_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    """Sum revenue by day of the week."""
    return commercial.revenue_by_weekday(_by_time(spark, location))


def revenue_by_date(spark: SparkSession, location: str) -> DataFrame:
    """Sum revenue by date."""
    return commercial.revenue_by_date(_by_time(spark, location))


def revenue_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Sum revenue by hour of the day."""
    return commercial.revenue_by_hour(_by_time(spark, location))


def top_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 15 products by revenue."""
    return commercial.top_products(_top_products(spark, location))


def revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Sum revenue by category for the top 15 products."""
    return commercial.revenue_by_category(_top_products(spark, location))


def commercial_report_filtered(
    spark: SparkSession, location: str, selection: Selection = ONLINE_HOLIDAY_SEASON
) -> DataFrame:
    """Compute the four revenue charts, filtered by channel and date range."""
    return commercial.filtered_charts(_by_time(spark, location), selection)


def filter_facet_counts(
    spark: SparkSession, location: str, selection: Selection = ONLINE_HOLIDAY_SEASON
) -> DataFrame:
    """For every value of each filter, count the rows that match the other filter."""
    return commercial.facet_counts(_by_time(spark, location), selection)


def pricing_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Count compared, most expensive, cheapest and suspect-quote products."""
    return pricing.pricing_kpis(_positions(spark, location))


def position_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count products by price position relative to the market."""
    return pricing.position_distribution(_positions(spark, location))


def gap_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Compute each category's mean percentage gap between our price and the market average."""
    return pricing.gap_by_category(_positions(spark, location))


def position_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Count products by category and price position."""
    return pricing.position_by_category(_positions(spark, location))


def most_overpriced(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 products priced above all competitors, by gap to the market average."""
    return pricing.most_overpriced(_positions(spark, location))


def suspect_products(spark: SparkSession, location: str) -> DataFrame:
    """Return products with an implausibly low current competitor quote."""
    return pricing.suspect_products(_positions(spark, location))


def customer_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return customer and VIP counts, the average ticket and the top customer by revenue."""
    return customer_success.customer_kpis(_customers(spark, location))


def segment_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count customers by revenue segment."""
    return customer_success.segment_distribution(_customers(spark, location))


def revenue_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Sum revenue by customer region."""
    return customer_success.revenue_by_region(_customers(spark, location))


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 customers by revenue."""
    sort_order = desc_with_tiebreak("revenue", "customer_id")
    k = customer_success.TOP_CUSTOMERS
    ranked_customers = top_by_measure(
        _customers(spark, location), sort_order, k, "revenue_rank"
    )
    return customer_success.top_customers(ranked_customers)


def customer_detail(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's location, segment and purchase totals."""
    return customer_success.customer_detail(_customers(spark, location))


def _by_time(spark: SparkSession, location: str) -> DataFrame:
    return sales_by_time(SilverViews.of_export(spark, location).sales)


def _top_products(spark: SparkSession, location: str) -> DataFrame:
    silver = SilverViews.of_export(spark, location)
    sort_order = desc_with_tiebreak("revenue", "product_id")
    k = commercial.TOP_PRODUCTS
    return top_by_measure(
        compute_product_totals(silver.sales, silver.products),
        sort_order,
        k,
        "revenue_rank",
    )


def _positions(spark: SparkSession, location: str) -> DataFrame:
    silver = SilverViews.of_export(spark, location)
    return compute_market_positions(silver.products, silver.quotes)


def _customers(spark: SparkSession, location: str) -> DataFrame:
    silver = SilverViews.of_export(spark, location)
    return compute_customer_totals(silver.customers, silver.sales)
