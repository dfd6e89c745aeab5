"""Customer behaviour over time. Covers all sales, even those missing a customer record."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_diff,
    element_at,
    explode,
    lit,
    size,
    sort_array,
    trunc,
    when,
    zip_with,
)

from balcao import policy
from balcao.functions.dates import calendar_months_between
from balcao.functions.money import AMOUNT_TYPE, zero_if_null, to_amount, total
from balcao.operators.ordered import running_totals
from balcao.operators.ranking import exact_quantiles
from balcao.reports.commercial import revenue_by
from balcao.sources.scratch import checkpoint_rows

MAX_RFM_SCORE = 5


def aggregate_customer_activity(sales: DataFrame) -> DataFrame:
    """Return each customer's sorted `visits`, `purchase_days`, `revenue` and `recency_days`.

    `visits` holds distinct purchase dates, so the array stays bounded even for a shared account.
    Recency is relative to the latest sale date in the dataset.
    """
    activity = checkpoint_rows(
        sales.groupBy("customer_id").agg(
            sort_array(collect_set("sale_date")).alias("visits"),
            total("revenue").alias("revenue"),
        )
    )
    last_purchase_date = element_at("visits", -1)
    latest_sale_date = activity.agg(F.max(last_purchase_date)).scalar()
    return activity.withColumns(
        {
            "purchase_days": size("visits").cast("bigint"),
            "recency_days": date_diff(latest_sale_date, last_purchase_date),
        }
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, defined by first purchase month."""
    monthly_revenue = revenue_by(
        sales.withColumn("month", trunc("sale_date", "month")), "customer_id", "month"
    )
    # Partitions stay small in both windows: at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = calendar_months_between(col("month"), col("cohort_month"))
    return (
        monthly_revenue.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
            (col("active_customers") / cohort_size).alias("retention"),
        )
    )


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue (RFM).

    A score is 1 plus the number of complete quintiles of customers that rank strictly lower, which
    equals the number of quintile thresholds the customer exceeds. Comparing against the twelve
    exact thresholds (four per metric) avoids a global ranking of customers.
    """
    activity = aggregate_customer_activity(sales)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_days"),
        "revenue_score": zero_if_null("revenue"),
    }
    metric_values = activity.select(
        *(metric.cast(AMOUNT_TYPE).alias(name) for name, metric in metrics.items())
    )
    probabilities = {
        f"fifth_{n}": Fraction(n, MAX_RFM_SCORE) for n in range(1, MAX_RFM_SCORE)
    }
    quintiles = exact_quantiles(
        metric_values.unpivot([], list(metrics), "score", "merit"),
        ["score"],
        "merit",
        probabilities,
    )
    thresholds = {
        row.score: [row[name].low for name in probabilities]
        for row in quintiles.collect()
    }
    scores = [
        sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(name, ())
            ),
            lit(1),
        ).alias(name)
        for name, metric in metrics.items()
    ]
    return activity.select(
        "customer_id", "recency_days", "purchase_days", "revenue", *scores
    )


def segment_upgrade_times(sales: DataFrame) -> DataFrame:
    """Find the sale at which a customer's running revenue first reached each segment threshold."""
    cumulative_sales = running_totals(
        sales.select(
            "customer_id",
            "sale_id",
            "sold_at",
            zero_if_null("revenue").alias("revenue"),
        ),
        {"purchase_number": lit(1), "running_revenue": col("revenue")},
        order_by=["sold_at", "sale_id"],
        groups=["customer_id"],
    )
    # Running revenue never decreases, so each threshold is crossed by at most one sale.
    running_revenue = col("running_revenue")
    reached_segments = [
        when(
            (running_revenue - col("revenue") < threshold)
            & (running_revenue >= threshold),
            segment,
        )
        for segment, threshold in policy.SEGMENT_FLOORS.items()
    ]
    return cumulative_sales.select(
        "customer_id",
        explode(array(*reached_segments)).alias("segment"),
        "sale_id",
        col("sold_at").alias("reached_at"),
        "purchase_number",
        to_amount(running_revenue),
    ).filter("segment IS NOT NULL")


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute the median and longest interval between purchase dates for each repeat customer.

    A customer is `overdue` if the time since their last purchase exceeds their longest interval.
    """
    return (
        aggregate_customer_activity(sales)
        .filter("purchase_days > 1")
        .withColumn("n", size("visits") - 1)
        .withColumn(
            "gaps",
            sort_array(
                zip_with(
                    F.slice("visits", 2, "n"), F.slice("visits", 1, "n"), date_diff
                )
            ),
        )
        .selectExpr(
            "customer_id",
            "purchase_days",
            "(gaps[(n - 1) div 2] + gaps[n div 2]) / 2 AS median_gap_days",
            "gaps[n - 1] AS longest_gap_days",
            "recency_days AS silent_days",
            "recency_days > gaps[n - 1] AS overdue",
        )
    )
