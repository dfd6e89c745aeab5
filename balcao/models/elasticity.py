"""Price elasticity of demand: how the quantity per sale responds to the price paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_slope, when

from balcao.analytics.prices import with_list_price

# Minimum sample size and log-price range needed for a meaningful regression.
MIN_SALES = 30
MIN_PRICE_SPREAD = 0.001


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price paid / list price) per category.

    The slope is the percent change in quantity for a one percent rise in price.
    """
    observations = with_list_price(sales, products).selectExpr(
        "category",
        "ln(double(unit_price) / double(current_price)) AS x",
        "ln(quantity) AS y",
    )
    has_enough_data = (count("*") >= MIN_SALES) & (
        F.max("x") - F.min("x") >= MIN_PRICE_SPREAD
    )
    return observations.groupBy("category").agg(
        count("*").alias("sale_count"),
        when(has_enough_data, regr_slope("y", "x")).alias("elasticity"),
        when(has_enough_data, regr_intercept("y", "x")).alias("intercept"),
    )
