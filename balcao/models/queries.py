"""Entry points that train and apply each model on the export in a feed folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.models import (
    anomalies,
    categories,
    clusters,
    elasticity,
    forecast,
    recommendations,
    repurchase,
)
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.layer import SilverViews

SALES_YEAR_START = date(2025, 2, 1)


def customer_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and revenue."""
    return clusters.cluster_customers(
        SilverViews.of_export(spark, location).valid_sales
    )


def repurchase_prediction(spark: SparkSession, location: str) -> DataFrame:
    """Predict each buyer's 60-day repurchase probability, evaluated on the last 60 days."""
    return repurchase.repurchase_prediction(
        SilverViews.of_export(spark, location).valid_sales
    )


def revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast daily revenue per category four weeks ahead, evaluated on the last four weeks."""
    silver = SilverViews.for_joins(spark, location)
    return forecast.revenue_forecast(silver.valid_sales, silver.products)


def price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each category's elasticity of quantity per sale to the paid-to-list price ratio."""
    silver = SilverViews.for_joins(spark, location)
    return elasticity.price_elasticity(silver.valid_sales, silver.products)


def category_prediction(
    spark: SparkSession, location: str, training_cutoff: date = SALES_YEAR_START
) -> DataFrame:
    """Predict categories for new and uncategorised products from their name, brand and price."""
    products = SilverViews.of_export(spark, location).products
    return categories.predict_categories(products, training_cutoff)


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on all customers' purchases."""
    silver = SilverViews.for_joins(spark, location)
    return recommendations.product_recommendations(
        silver.valid_sales, silver.products, silver.customers
    )


def quote_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute an anomaly score for each competitor quote and flag implausibly low or high ones."""
    silver = SilverViews.of_export(spark, location)
    return anomalies.score_quote_anomalies(silver.load(QUOTES.name), silver.products)
