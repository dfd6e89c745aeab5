"""Queries that build each silver table from a feed folder and publish it to a scratch warehouse.

All rows are returned, even if a fail-severity rule violation blocked publishing.
"""

from pyspark.sql import DataFrame, SparkSession

from balcao.quality.gate import materialize
from balcao.silver.competitor_prices import QUOTES, STRICT_QUOTES
from balcao.silver.customers import CUSTOMERS
from balcao.silver.entity import Entity
from balcao.silver.layer import SilverViews
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.warehouse import Warehouse


def silver_products(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per product, with a trimmed name, decimal price and price band."""
    return _publish(spark, location, PRODUCTS)


def silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per customer, with state, region and any title stripped from the name."""
    return _publish(spark, location, CUSTOMERS)


def silver_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per sale, with revenue, calendar columns and the two catalogue flags."""
    return _publish(spark, location, SALES)


def silver_competitor_prices(
    spark: SparkSession, location: str, strict_times: bool = False
) -> DataFrame:
    """Return the latest quote per product and competitor, with implausibly low prices flagged."""
    return _publish(spark, location, STRICT_QUOTES if strict_times else QUOTES)


def _publish(spark: SparkSession, location: str, entity: Entity) -> DataFrame:
    df = SilverViews.of_export(spark, location).table(entity)
    return materialize(Warehouse.scratch(spark), entity.table, df, entity.rules).rows
