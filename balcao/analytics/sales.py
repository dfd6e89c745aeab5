"""Sales analytics: multidimensional aggregates, revenue trends and product rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    explode,
    expr,
    grouping_id,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from balcao.functions.labels import first_matching_label
from balcao.functions.money import (
    divide_to_cents,
    zero_if_null,
    percent_gap,
    to_amount,
    total,
)
from balcao.gold.measures import rollup_aggregates, sales_aggregates
from balcao.gold.sales_by_product import join_product_attributes
from balcao.operators.joins import lookup, union_all
from balcao.operators.ordered import running_totals
from balcao.operators.ranking import desc_with_tiebreak, rank_within, top_by_rank
from balcao.reports.commercial import TOP_PRODUCTS, revenue_by
from balcao.sources.scratch import checkpoint_rows

# A product gets the first class whose limit exceeds the revenue share of all higher-ranked products.
ABC_LIMITS_PCT = {"A": 80, "B": 95}

DORMANT_DAYS = 90


def sales_cube(sales: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct customers by region, segment, category and channel.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 in that order. Each customer
    has one region and one segment, so distinct counts are additive across those dimensions. Only
    category and channel need customer-level grouping sets, which expands pre-aggregated rows 4x
    instead of expanding every sale 16x.
    """
    pre_aggregated = (
        join_product_attributes(sales, products, "category")
        .groupBy("customer_id", "category", "channel")
        .agg(*sales_aggregates())
    )
    customer_cols = ("customer_id", "region", "segment")
    grouping_sets = [
        (*customer_cols, "category", "channel"),
        (*customer_cols, "category"),
        (*customer_cols, "channel"),
        customer_cols,
    ]
    per_customer = (
        lookup(pre_aggregated, segments.select(*customer_cols), "customer_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grouping_id().alias("left_out"), *rollup_aggregates())
    )
    per_group = per_customer.groupBy(
        "region", "segment", "category", "channel", "left_out"
    ).agg(*rollup_aggregates(), count("*").alias("buyers"))
    base_cols = ("category", "channel", "left_out")
    grouping_sets = [
        (*base_cols, "region", "segment"),
        (*base_cols, "region"),
        (*base_cols, "segment"),
        base_cols,
    ]
    return (
        per_group.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_id().alias("also_out"),
            *rollup_aggregates(),
            F.sum("buyers").alias("buyers")
        )
        .selectExpr(
            "int(also_out * 4 + left_out) AS rolled_up",
            "region",
            "segment",
            "category",
            "channel",
            "sale_count",
            "units_sold",
            "revenue",
            "buyers AS unique_customers",
        )
    )


def aggregate_daily_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily `sale_count` and `revenue` by category, zero-filled over the full date range."""
    daily_sales = checkpoint_rows(
        join_product_attributes(sales, products, "category")
        .groupBy("category", "sale_date")
        .agg(*sales_aggregates())
    )
    date_range = daily_sales.agg(
        sequence(F.min("sale_date"), F.max("sale_date"))
    ).scalar()
    date_spine = (
        daily_sales.select("category")
        .distinct()
        .withColumn("days", date_range)
        .select("category", explode("days").alias("sale_date"))
    )
    return (
        union_all([daily_sales, date_spine])
        .groupBy("category", "sale_date")
        .agg(
            zeroifnull(F.sum("sale_count")).alias("sale_count"),
            zero_if_null(total("revenue")).alias("revenue"),
        )
    )


def revenue_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue and weekly change by category."""
    # Window partitions stay small: one row per calendar day.
    daily_window = Window.partitionBy("category").orderBy("sale_date")
    mtd_window = Window.partitionBy("category", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    return aggregate_daily_revenue(sales, products).select(
        "category",
        "sale_date",
        "revenue",
        to_amount(F.sum("revenue").over(daily_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_amount(F.sum("revenue").over(mtd_window)).alias("month_to_date"),
        percent_gap(col("revenue"), lag("revenue", 7).over(daily_window)).alias(
            "week_change_pct"
        ),
    )


def revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive components.

    For products sold in both months, `volume_effect` is the change in units at the previous month's
    average price, rounded to cents per product, and `price_effect` is the remaining change.
    `entered_revenue` comes from products with no sales in the previous month. `left_revenue` is
    negative and comes from products sold in the previous month but not the current one.
    """
    monthly_sales = checkpoint_rows(
        sales.dropna(subset="revenue")
        .groupBy("product_id", trunc("sale_date", "month").alias("sale_month"))
        .agg(*sales_aggregates())
    )
    first_month, last_month = (
        monthly_sales.agg(agg_fn("sale_month")).scalar() for agg_fn in (F.min, F.max)
    )
    previous_sales = monthly_sales.selectExpr(
        "product_id",
        "add_months(sale_month, 1) sale_month",
        "units_sold had",
        "revenue earned",
    )
    with_previous = monthly_sales.join(
        previous_sales, ["product_id", "sale_month"], "full"
    ).filter((col("sale_month") > first_month) & (col("sale_month") <= last_month))
    volume_effect = to_amount(
        divide_to_cents(expr("(units_sold - had) * earned"), col("had"))
    )
    measures = {
        "previous_revenue": col("earned"),
        "volume_effect": volume_effect,
        "price_effect": col("revenue") - col("earned") - volume_effect,
        "entered_revenue": when(isnull("earned"), col("revenue")),
        "left_revenue": when(isnull("revenue"), -col("earned")),
        "revenue": col("revenue"),
    }
    return (
        join_product_attributes(with_previous, products, "category")
        .groupBy("category", "sale_month")
        .agg(
            *(
                zero_if_null(total(measure)).alias(name)
                for name, measure in measures.items()
            )
        )
    )


def dormant_products(
    sales: DataFrame, products: DataFrame, min_idle_days: int = DORMANT_DAYS
) -> DataFrame:
    """Find catalogue products unsold for at least `min_idle_days`, as of the dataset's latest sale.

    `idle_days` is measured from a product's last sale, or from its creation date if it never sold.
    Products with no sales and no creation timestamp are included with a null `idle_days`.
    """
    product_sales = checkpoint_rows(
        sales.groupBy("product_id").agg(
            F.max("sale_date").alias("last_sale_date"),
            total("revenue").alias("revenue"),
        )
    )
    latest_sale_date = product_sales.agg(F.max("last_sale_date")).scalar()
    idle_since = coalesce("last_sale_date", to_date("created_at"))
    return (
        products.filter("product_id IS NOT NULL")
        .join(product_sales, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            "current_price",
            "last_sale_date",
            date_diff(latest_sale_date, idle_since).alias("idle_days"),
            zero_if_null("revenue").alias("revenue"),
        )
        .filter((col("idle_days") >= min_idle_days) | isnull("idle_days"))
    )


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank sold products by revenue and classify them as A, B or C by cumulative revenue share."""
    ranked = running_totals(
        revenue_by(sales, "product_id"),
        {"revenue_rank": lit(1), "running_revenue": col("revenue")},
        desc_with_tiebreak("revenue", "product_id"),
        grand_totals={"all_revenue": "running_revenue"},
    )
    preceding_revenue = col("running_revenue") - zero_if_null("revenue")
    class_conditions = {
        name: preceding_revenue * 100 < col("all_revenue") * limit
        for name, limit in ABC_LIMITS_PCT.items()
    }
    return ranked.select(
        "product_id",
        "revenue",
        col("revenue_rank").cast("int"),
        to_amount(col("running_revenue")),
        first_matching_label(class_conditions, "C").alias("abc_class"),
    )


def top_products_by_region(
    sales: DataFrame, products: DataFrame, customers: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top k products by revenue per region and month, with the previous month's rank."""
    regional_sales = lookup(
        sales, customers.select("customer_id", "region"), "customer_id"
    )
    partition_cols = ["region", "sale_month"]
    monthly_revenue = revenue_by(
        regional_sales.withColumn("sale_month", trunc("sale_date", "month")),
        *partition_cols,
        "product_id"
    )
    sort_order = desc_with_tiebreak("revenue", "product_id")
    ranked = checkpoint_rows(
        rank_within(monthly_revenue, partition_cols, sort_order, "revenue_rank")
    )
    top_k = top_by_rank(ranked, "revenue_rank", k)
    previous_ranks = lookup(ranked, top_k, "product_id", "left_semi").selectExpr(
        "struct(region, add_months(sale_month, 1) AS sale_month, product_id) AS entry",
        "revenue_rank AS previous_rank",
    )
    with_previous = top_k.join(
        previous_ranks, struct(*partition_cols, "product_id") == col("entry"), "left"
    )
    return join_product_attributes(with_previous, products, "product_name").select(
        *partition_cols,
        "product_id",
        "product_name",
        "revenue",
        "revenue_rank",
        "previous_rank"
    )
