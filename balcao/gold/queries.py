"""Build each gold table from a feed folder in one plan and publish it to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from balcao.gold.customer_segments import CUSTOMER_SEGMENTS, compute_customer_totals
from balcao.gold.price_competitiveness import PRICE_COMPETITIVENESS
from balcao.gold.sales_by_product import SALES_BY_PRODUCT
from balcao.gold.sales_by_time import SALES_BY_TIME
from balcao.gold.table import GoldTable
from balcao.silver.layer import SilverViews
from balcao.silver.sales import SALES
from balcao.sources.scratch import HIGH_COMPRESSION_CODEC, stash
from balcao.sources.warehouse import Warehouse


def sales_by_time(spark: SparkSession, location: str) -> DataFrame:
    """Return sale count, units, revenue and distinct customers per date, hour and channel."""
    silver = SilverViews.of_export(spark, location)
    return _publish(spark, SALES_BY_TIME, silver.sales)


def sales_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Return totals, average ticket and revenue ranks for every product sold."""
    silver = SilverViews.of_export(spark, location)
    return _publish(spark, SALES_BY_PRODUCT, silver.sales, silver.products)


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Return purchase totals, revenue segment and rank for every known customer."""
    silver = SilverViews.of_export(spark, location)
    return _publish(spark, CUSTOMER_SEGMENTS, silver.customers, silver.sales)


def price_competitiveness(spark: SparkSession, location: str) -> DataFrame:
    """Return each quoted product's competitor price comparison, market position and sales."""
    silver = SilverViews.of_export(spark, location)
    return _publish(
        spark, PRICE_COMPETITIVENESS, silver.products, silver.quotes, silver.sales
    )


def _publish(spark: SparkSession, table: GoldTable, *inputs: DataFrame) -> DataFrame:
    with Warehouse.scratch(spark).begin() as release:
        table.write(release, table.build(*inputs))
    return release.read(table.table)
