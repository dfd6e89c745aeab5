"""Forecast daily revenue per category, holding out the most recent weeks for evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_diff,
    dayofweek,
    expr,
    median,
    try_divide,
    when,
)

from balcao.analytics.sales import aggregate_daily_revenue
from balcao.sources.scratch import checkpoint_rows

HORIZON_DAYS = 28

# The level is the median over this many recent weeks, which makes it robust to sales spikes.
_LEVEL_WEEKS = 13

# At this many sales, category and shop-wide weekly seasonality are weighted equally.
_SHRINKAGE_PRIOR_SALES = 20_000


def revenue_forecast(
    sales: DataFrame, products: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return actual revenue, a flat baseline and the forecast for each category and holdout day.

    The forecast is the category's recent level times a weekday factor, both fitted only on days
    before the holdout. The baseline is the daily mean of the immediately preceding period.
    """
    # Every window partition here holds at most one row per calendar day.
    last_day = F.max("sale_date").over(Window.partitionBy("category"))
    daily_revenue = checkpoint_rows(
        aggregate_daily_revenue(sales, products).withColumns(
            {
                "age": date_diff(last_day, "sale_date") - horizon_days,
                "weekday_num": dayofweek("sale_date"),
                "amount": col("revenue").cast("double"),
            }
        )
    )
    training = daily_revenue.filter("age >= 0")
    holdout = daily_revenue.filter("age < 0")
    return (
        holdout.join(_category_levels(training, horizon_days), "category")
        .join(_weekday_factors(training), ["category", "weekday_num"], "left")
        .selectExpr(
            "category",
            "sale_date",
            "revenue AS actual_revenue",
            "baseline_revenue",
            "level * coalesce(factor, 1) AS forecast_revenue",
        )
    )


def _category_levels(training: DataFrame, horizon_days: int) -> DataFrame:
    """Compute the daily revenue level and baseline for each category with at least one sale."""
    weekly_stats = training.groupBy("category", expr("age div 7 AS week")).agg(
        avg("amount").alias("daily_mean"),
        F.sum(when(col("age") < horizon_days, col("revenue"))).alias("lately"),
        F.sum("sale_count").alias("sale_count"),
    )
    return (
        weekly_stats.groupBy("category")
        .agg(
            median(when(col("week") < _LEVEL_WEEKS, col("daily_mean"))).alias("level"),
            (F.sum("lately").cast("double") / horizon_days).alias("baseline_revenue"),
            F.sum("sale_count").alias("sale_count"),
        )
        .filter("sale_count > 0")
    )


def _weekday_factors(training: DataFrame) -> DataFrame:
    """Compute weekday revenue relative to an average day, shrunk toward the shop-wide factor."""
    weekday_stats = training.groupBy("category", "weekday_num").agg(
        avg("amount").alias("own"), F.sum("sale_count").alias("sale_count")
    )
    shop_totals = weekday_stats.groupBy("weekday_num").agg(F.sum("own").alias("shop"))
    window = Window.partitionBy("category")
    factor, prior = (
        try_divide(name, avg(name).over(window)) for name in ("own", "shop")
    )
    sale_count = F.sum("sale_count").over(window)
    weight = sale_count / (sale_count + _SHRINKAGE_PRIOR_SALES)
    return weekday_stats.join(shop_totals, "weekday_num").select(
        "category",
        "weekday_num",
        (weight * factor + (1 - weight) * prior).alias("factor"),
    )
