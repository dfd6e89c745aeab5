"""Pricing report: how our prices compare with competitor prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from balcao import policy
from balcao.functions.money import rounded_mean
from balcao.operators.ranking import desc_with_tiebreak, top_by_measure

MOST_OVERPRICED = 20


def pricing_kpis(pricing: DataFrame) -> DataFrame:
    """Return one row counting compared, most expensive, cheapest and suspect-quote products."""
    position = col("price_position")
    return pricing.agg(
        count("*").alias("product_count"),
        count_if(position == policy.MOST_EXPENSIVE).alias("dearest_count"),
        count_if(position == policy.CHEAPEST).alias("cheapest_count"),
        count_if("has_suspect_price").alias("suspect_count"),
    )


def position_distribution(pricing: DataFrame) -> DataFrame:
    """Count products by price position."""
    return pricing.groupBy("price_position").agg(count("*").alias("product_count"))


def gap_by_category(pricing: DataFrame) -> DataFrame:
    """Compute each category's unweighted mean percentage gap to the market average."""
    return pricing.groupBy("category").agg(
        count("*").alias("product_count"),
        rounded_mean("gap_to_avg_pct").alias("avg_gap_pct"),
    )


def position_by_category(pricing: DataFrame) -> DataFrame:
    """Count products by category and price position."""
    return pricing.groupBy("category", "price_position").agg(
        count("*").alias("product_count")
    )


def most_overpriced(pricing: DataFrame, k: int = MOST_OVERPRICED) -> DataFrame:
    """Return the top k products priced above all competitors, by gap to the market average."""
    overpriced = pricing.filter(col("price_position") == policy.MOST_EXPENSIVE).select(
        "product_id",
        "product_name",
        "category",
        "our_price",
        "market_avg",
        "market_max",
        "gap_to_avg_pct",
        "has_suspect_price",
    )
    return top_by_measure(
        overpriced, desc_with_tiebreak("gap_to_avg_pct", "product_id"), k, "gap_rank"
    )


def suspect_products(pricing: DataFrame) -> DataFrame:
    """Return products with an implausibly low current competitor quote."""
    return pricing.filter("has_suspect_price").select(
        "product_id",
        "product_name",
        "category",
        "our_price",
        "market_min",
        "market_avg",
        "gap_to_min_pct",
        "price_position",
    )
