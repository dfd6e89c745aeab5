"""Pricing analytics: comparisons and trends across sale, list and competitor prices."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    try_sum,
    when,
    zeroifnull,
)

from balcao.functions.money import percent_gap, total
from balcao.gold.price_competitiveness import (
    compute_market_stats,
    classify_market_position,
)
from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.operators.ordered import as_of_join, forward_fill
from balcao.operators.ranking import exact_quantiles
from balcao.quality.rules import passes_rules
from balcao.silver.competitor_prices import QUOTES, attach_own_price
from balcao.sources.scratch import checkpoint_rows


def with_list_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add list price, price band and category to sales, dropping those with no positive list price."""
    priced_products = products.filter("current_price > 0")
    list_prices = priced_products.select(
        "product_id", "category", "price_band", "current_price"
    )
    return lookup(sales, list_prices, "product_id", "inner")


def discount_by_price_band(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare actual revenue with revenue at list price, by category, price band and channel."""
    return (
        with_list_price(sales, products)
        .groupBy("category", "price_band", "channel")
        .agg(
            count("*").alias("sale_count"),
            count_if(expr("unit_price < current_price")).alias("discounted_sales"),
            total("revenue").alias("revenue"),
            total(expr("quantity * current_price")).alias("list_revenue"),
        )
        .withColumn("discount_pct", -percent_gap(col("revenue"), col("list_revenue")))
    )


def build_quote_history(raw_quotes: DataFrame) -> DataFrame:
    """Return the highest valid quote per product, competitor and non-null timestamp."""
    return (
        QUOTES.each_row(raw_quotes)
        .filter(passes_rules(QUOTES.rules) & isnotnull("collected_at"))
        .groupBy(*QUOTES.key, "collected_at")
        .agg(F.max("competitor_price").alias("competitor_price"))
    )


def detect_competitor_price_changes(history: DataFrame) -> DataFrame:
    """Return quotes whose price differs from the competitor's previous quote for the product."""
    quote_struct = expr(
        "struct(collected_at AS previous_at, competitor_price AS previous_price)"
    )
    with_previous = forward_fill(
        history.withColumn("previous", quote_struct),
        "previous",
        order_by=["collected_at"],
        groups=QUOTES.key,
        include_current=False,
    )
    return (
        with_previous.select(*history.columns, "previous.*")
        .filter("competitor_price != previous_price")
        .withColumn(
            "change_pct", percent_gap(col("competitor_price"), col("previous_price"))
        )
    )


def build_market_timeline(history: DataFrame) -> DataFrame:
    """Compute each product's market statistics as of each of its quote timestamps.

    Uses each competitor's latest price as of that timestamp, with no staleness limit.
    """
    history = annotate_hot_keys(checkpoint_rows(history), ["product_id"])
    timestamps = history.select("product_id", "collected_at").distinct()
    first_seen = history.groupBy(*QUOTES.key).agg(F.min("collected_at").alias("since"))
    time_spine = lookup(timestamps, first_seen, "product_id", "inner").filter(
        "collected_at >= since"
    )
    prices = as_of_join(time_spine.drop("since"), history, QUOTES.key, "collected_at")
    return compute_market_stats(prices, "product_id", "collected_at")


def market_price_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each sale's unit price with competitor prices as of the time of sale.

    Quotes are pre-aggregated per product and timestamp to avoid join fan-out across competitors.
    """
    timeline = build_market_timeline(history).withColumnRenamed(
        "collected_at", "sold_at"
    )
    sale_prices = sales.select("sale_id", "product_id", "sold_at", "unit_price")
    has_quotes = isnotnull("competitor_count")
    return as_of_join(sale_prices, timeline, ["product_id"], "sold_at").select(
        *sale_prices.columns,
        zeroifnull("competitor_count").alias("competitor_count"),
        "market_min",
        "market_avg",
        "market_max",
        when(has_quotes, classify_market_position(col("unit_price"))).alias(
            "price_position"
        ),
    )


def competitor_scorecard(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise each competitor's prices relative to ours.

    Counts the products it quotes, undercuts us on, is cheapest on and has suspect prices for, and
    computes the median ratio of its price to ours.
    """
    price_ratios = checkpoint_rows(
        attach_own_price(quotes, products)
        .filter("competitor_price > 0 AND our_price > 0")
        .withColumn("ratio", expr("double(competitor_price) / double(our_price)"))
    )
    min_prices = price_ratios.groupBy("product_id").agg(
        F.min("competitor_price").alias("lowest")
    )
    counts = (
        lookup(price_ratios, min_prices, "product_id")
        .groupBy("competitor")
        .agg(
            count("*").alias("product_count"),
            count_if(expr("competitor_price < our_price")).alias("undercut_count"),
            count_if(expr("competitor_price = lowest")).alias("cheapest_count"),
            count_if("suspect_price").alias("suspect_count"),
        )
    )
    median_bounds = exact_quantiles(
        price_ratios, ["competitor"], "ratio", {"half": Fraction(1, 2)}
    )
    medians = median_bounds.selectExpr(
        "competitor AS shop", "(half.low + half.high) / 2 AS median_ratio"
    )
    return counts.join(medians, expr("competitor <=> shop")).drop("shop")


def positions_without_suspects(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Return products whose price position changes when suspect quotes are excluded.

    The pricing table includes every quote, so a single typo can make a product look overpriced. If
    all of a product's quotes are suspect, its `plausible_position` is null.
    """
    evaluated_quotes = attach_own_price(quotes, products).dropna(subset="suspect_price")
    scenario_quotes = evaluated_quotes.selectExpr(
        "*", "explode(array(false, true)) AS screened"
    ).filter("NOT (screened AND suspect_price)")
    market_stats = compute_market_stats(
        scenario_quotes, "product_id", "our_price", "screened"
    ).withColumn("position", classify_market_position(col("our_price")))
    return (
        market_stats.groupBy("product_id", "our_price")
        .agg(
            expr(
                "sum(if(screened, -competitor_count, competitor_count)) AS suspect_quotes"
            ),
            expr("max(market_avg) FILTER (WHERE NOT screened) AS market_avg"),
            expr("max(position) FILTER (WHERE NOT screened) AS price_position"),
            expr("max(market_avg) FILTER (WHERE screened) AS plausible_avg"),
            expr("max(position) FILTER (WHERE screened) AS plausible_position"),
        )
        .filter("plausible_position IS DISTINCT FROM price_position")
    )


def revenue_by_price_position(pricing: DataFrame) -> DataFrame:
    """Aggregate actual, list-price and market-price revenue by category and price position."""
    return (
        pricing.dropna(subset=["our_price", "market_avg"])
        .groupBy("category", "price_position")
        .agg(
            count("*").alias("product_count"),
            try_sum("units_sold").alias("units_sold"),
            total("revenue").alias("revenue"),
            total(expr("units_sold * our_price")).alias("revenue_at_our_price"),
            total(expr("units_sold * market_avg")).alias("revenue_at_market"),
        )
    )
