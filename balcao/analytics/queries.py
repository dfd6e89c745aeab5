"""Query entry points that run each analysis directly on the export in a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from balcao.analytics import baskets, customers, prices, sales, sketches
from balcao.gold.customer_segments import compute_customer_totals
from balcao.gold.price_competitiveness import price_competitiveness
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.layer import SilverViews
from balcao.sources.feeds import FeedFolder


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of sales and distinct customers by region, segment, category and channel."""
    silver = SilverViews.for_joins(spark, location)
    segments = compute_customer_totals(silver.customers, silver.sales)
    return sales.sales_cube(silver.valid_sales, silver.products, segments)


def revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute gap-filled daily revenue by category, with rolling totals and weekly change."""
    silver = SilverViews.for_joins(spark, location)
    return sales.revenue_trend(silver.valid_sales, silver.products)


def revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, price and assortment effects."""
    silver = SilverViews.of_export(spark, location)
    return sales.revenue_bridge(silver.valid_sales, silver.products)


def dormant_products(spark: SparkSession, location: str) -> DataFrame:
    """Find catalogue products with no sales for at least 90 days."""
    silver = SilverViews.of_export(spark, location)
    return sales.dormant_products(silver.valid_sales, silver.products)


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return sales.product_abc_classes(_read_valid_sales(spark, location))


def top_products_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 15 products per region and month, with their previous month's rank."""
    silver = SilverViews.for_joins(spark, location)
    return sales.top_products_by_region(
        silver.valid_sales, silver.products, silver.customers
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention and revenue per cohort, defined by first purchase month."""
    return customers.cohort_retention(_read_valid_sales(spark, location))


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue (RFM)."""
    return customers.customer_rfm_scores(_read_valid_sales(spark, location))


def segment_upgrade_times(spark: SparkSession, location: str) -> DataFrame:
    """Find the sale at which a customer's running revenue first reached each segment threshold."""
    return customers.segment_upgrade_times(_read_valid_sales(spark, location))


def purchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Compute purchase intervals for repeat customers and flag those overdue for a purchase."""
    return customers.purchase_intervals(_read_valid_sales(spark, location))


def discount_by_price_band(spark: SparkSession, location: str) -> DataFrame:
    """Compare prices paid with list prices, by category, price band and channel."""
    silver = SilverViews.for_joins(spark, location)
    return prices.discount_by_price_band(silver.valid_sales, silver.products)


def competitor_price_changes(spark: SparkSession, location: str) -> DataFrame:
    """Detect price changes for each competitor and product."""
    return prices.detect_competitor_price_changes(_read_quote_history(spark, location))


def market_price_at_sale(spark: SparkSession, location: str) -> DataFrame:
    """Compare each sale's unit price with competitor prices as of the time of sale."""
    history = _read_quote_history(spark, location)
    return prices.market_price_at_sale(_read_valid_sales(spark, location), history)


def competitor_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each competitor's product coverage and how often it undercuts us or is cheapest."""
    silver = SilverViews.of_export(spark, location)
    return prices.competitor_scorecard(silver.quotes, silver.products)


def positions_without_suspects(spark: SparkSession, location: str) -> DataFrame:
    """Return products whose price position changes when suspect quotes are excluded."""
    silver = SilverViews.of_export(spark, location)
    return prices.positions_without_suspects(silver.quotes, silver.products)


def revenue_by_price_position(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate actual, list-price and market-price revenue by category and price position."""
    silver = SilverViews.of_export(spark, location)
    pricing = price_competitiveness(silver.products, silver.quotes, silver.sales)
    return prices.revenue_by_price_position(pricing)


def product_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return baskets.product_pairs(
        baskets.build_baskets(_read_valid_sales(spark, location))
    )


def frequent_bundles(spark: SparkSession, location: str) -> DataFrame:
    """Find frequent itemsets of three to five products bought in the same checkout."""
    return baskets.find_frequent_itemsets(
        baskets.build_baskets(_read_valid_sales(spark, location))
    )


def product_families(spark: SparkSession, location: str) -> DataFrame:
    """Group products into families using connected components of the co-purchase graph."""
    return baskets.find_product_families(_read_valid_sales(spark, location))


def product_centrality(spark: SparkSession, location: str) -> DataFrame:
    """Compute PageRank on the co-purchase graph to identify anchor products for promotions."""
    return baskets.compute_product_pagerank(
        baskets.build_baskets(_read_valid_sales(spark, location))
    )


def approx_unique_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct customers per day, per month and overall."""
    return sketches.approx_unique_customers(_read_valid_sales(spark, location))


def approx_ticket_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p90 and p99 revenue per sale, by category and channel."""
    silver = SilverViews.for_joins(spark, location)
    return sketches.approx_ticket_quantiles(silver.valid_sales, silver.products)


def approx_best_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 100 products per channel by sale count."""
    return sketches.approx_best_sellers(_read_valid_sales(spark, location))


def approx_category_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    silver = SilverViews.for_joins(spark, location)
    return sketches.approx_category_overlap(silver.valid_sales, silver.products)


def _read_valid_sales(spark: SparkSession, location: str) -> DataFrame:
    return SilverViews.of_export(spark, location).valid_sales


def _read_quote_history(spark: SparkSession, location: str) -> DataFrame:
    return prices.build_quote_history(FeedFolder(spark, location).export(QUOTES.name))
