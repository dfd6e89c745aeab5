"""Sales totals per date, hour and channel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from balcao.functions.dates import weekday_columns
from balcao.gold.measures import sales_aggregates
from balcao.gold.table import GoldTable
from balcao.silver.sales import SALES


def sales_by_time(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per date, hour and channel that has a sale.

    The exact distinct count also shuffles by customer, which spreads a skewed hour across tasks.
    """
    # FILTER makes Spark compute the totals separately from the distinct count, not per customer.
    customer_count = expr(
        "count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)"
    )
    return (
        sales.groupBy("sale_date", "sale_hour", "channel")
        .agg(*sales_aggregates(), customer_count.alias("unique_customers"))
        .withColumns(weekday_columns(col("sale_date")))
    )


SALES_BY_TIME = GoldTable(
    name="sales_by_time",
    inputs=(SALES.table,),
    build=sales_by_time,
    columns="""
        sale_date date COMMENT 'Wall-clock date of the sales',
        weekday string COMMENT 'Portuguese name of the weekday',
        weekday_num int COMMENT 'Weekday, from 1 for Sunday to 7 for Saturday',
        sale_hour int COMMENT 'Wall-clock hour, from 0 to 23',
        channel string COMMENT 'Sales channel',
        sale_count bigint COMMENT 'Number of sales',
        units_sold bigint COMMENT 'Units sold',
        revenue decimal(18,2) COMMENT 'Revenue in reais',
        unique_customers bigint COMMENT 'Distinct buyers; must not be summed across rows'
    """,
)
