"""Estimates from mergeable sketches, which shuffle kilobytes per group instead of every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from balcao.gold.sales_by_product import join_product_attributes
from balcao.operators.ranking import global_rank, desc_with_tiebreak, top_within
from balcao.sources.scratch import checkpoint_rows

# Sketches of 2**14 entries have a standard error of 0.8%, so a 5% tolerance is six standard errors.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_unique_customers(sales: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct customers, per channel and for `ALL` channels.

    HyperLogLog sketches are built once per day and channel, then merged for coarser grains.
    """
    daily_sketches = sales.groupBy("sale_date", "channel").agg(
        count("*").alias("sale_count"),
        hll_sketch_agg(xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias("buyers"),
    )
    periods_expr = """stack(3, 'day', sale_date, 'month', trunc(sale_date, 'month'), 'total', NULL)
                 AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .withColumn("channel", explode(array("channel", lit("ALL"))))
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def approx_ticket_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 revenue per sale, by category and channel."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "revenue", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        join_product_attributes(sales, products, "category")
        .groupBy("category", "channel")
        .agg(
            count("*").alias("sale_count"),
            *(
                quantiles[index].alias(f"ticket_p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def approx_best_sellers(sales: DataFrame, k: int = 100) -> DataFrame:
    """Return the top k products per channel by sale count.

    Counts are exact because a frequent-items sketch only reports products above its error bound
    and may return fewer than k. Tasks shuffle one count per product, then only their local top k.
    """
    product_counts = checkpoint_rows(
        sales.groupBy("channel", "product_id").agg(count("*").alias("approx_sales"))
    )
    channel_totals = product_counts.groupBy("channel").agg(
        F.sum("approx_sales").alias("channel_sales")
    )
    top_k = top_within(
        product_counts,
        ["channel"],
        desc_with_tiebreak("approx_sales", "product_id"),
        k,
        "rank",
    )
    return top_k.drop("rank").join(channel_totals, "channel")


def approx_category_overlap(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate customer union and intersection sizes per category pair using Theta sketches."""
    sketches = (
        join_product_attributes(sales, products, "category")
        .groupBy("category")
        .agg(
            theta_sketch_agg(xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias(
                "buyers"
            )
        )
    )
    indexed = global_rank(sketches, ["category"], "number")
    # The output has one row per pair anyway, so replicate each category once per preceding category.
    left = indexed.selectExpr("category AS category_a", "buyers AS a", "number")
    right = indexed.filter("number > 1").selectExpr(
        "category AS category_b",
        "buyers AS b",
        "explode(sequence(1, number - 1)) AS number",
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", DISTINCT_SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left.join(right, "number").select(
        "category_a",
        "category_b",
        union_size.alias("either_customers"),
        least(intersection_size, union_size).alias("both_customers"),
    )
