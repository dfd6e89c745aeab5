"""Price competitiveness: each quoted product's price compared with current competitor prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from balcao.functions.labels import flag_suspect_price, price_position
from balcao.functions.money import mean_price, percent_gap, to_amount
from balcao.gold.sales_by_product import aggregate_product_sales
from balcao.gold.table import GoldTable
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES


def compute_market_stats(quotes: DataFrame, *keys: str) -> DataFrame:
    """Compute the quote count and mean, min and max price per key, including suspect quotes."""
    return quotes.groupBy(*keys).agg(
        count("*").alias("competitor_count"),
        mean_price("competitor_price").alias("market_avg"),
        F.min("competitor_price").alias("market_min"),
        F.max("competitor_price").alias("market_max"),
    )


def classify_market_position(price: Column) -> Column:
    """Classify a price against the columns produced by `compute_market_stats`."""
    return price_position(
        price, col("market_min"), col("market_avg"), col("market_max")
    )


def compute_market_positions(products: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute market statistics, price gaps and position for each known product with a quote."""
    our_price = col("our_price")
    market_min = col("market_min")
    catalogue = products.select(
        "product_id",
        "product_name",
        "category",
        col("current_price").alias("our_price"),
    )
    return catalogue.join(
        compute_market_stats(quotes, "product_id"), "product_id"
    ).withColumns(
        {
            "gap_to_avg_pct": percent_gap(our_price, col("market_avg")),
            "gap_to_min_pct": percent_gap(our_price, market_min),
            "price_position": classify_market_position(our_price),
            # Checking the minimum is enough: if any quote is suspect, the lowest one is too.
            "has_suspect_price": flag_suspect_price(market_min, our_price),
        }
    )


def join_product_sales(positions: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each product's `revenue` and `units_sold` from the output of `aggregate_product_sales`.

    Missing revenue defaults to 0, while a total that overflows the amount type is null.
    """
    return (
        positions.join(
            totals.select("product_id", "earned", "units_sold"), "product_id", "left"
        )
        .withColumn("revenue", to_amount(zeroifnull("earned")))
        .withColumn("units_sold", zeroifnull("units_sold"))
        .drop("earned")
    )


def price_competitiveness(
    products: DataFrame, quotes: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each quoted product's market position, revenue and units sold."""
    return join_product_sales(
        compute_market_positions(products, quotes), aggregate_product_sales(sales)
    )


PRICE_COMPETITIVENESS = GoldTable(
    name="price_competitiveness",
    inputs=(PRODUCTS.table, QUOTES.table, SALES.table),
    build=price_competitiveness,
    columns="""
        product_id string COMMENT 'Catalogue product with at least one quote',
        product_name string COMMENT 'Catalogue name',
        category string COMMENT 'Catalogue category',
        our_price decimal(10,2) COMMENT 'Our list price, in reais',
        market_avg decimal(10,2) COMMENT 'Mean of the current quotes, rounded to cents',
        market_min decimal(10,2) COMMENT 'Lowest current quote',
        market_max decimal(10,2) COMMENT 'Highest current quote',
        gap_to_avg_pct decimal(18,2) COMMENT 'Percent by which we are dearer than the mean quote',
        gap_to_min_pct decimal(18,2) COMMENT 'Percent by which we are dearer than the lowest quote',
        price_position string COMMENT 'Where our price stands among the quotes',
        has_suspect_price boolean COMMENT 'Whether any current quote is implausibly low',
        revenue decimal(18,2) COMMENT 'Revenue in reais; 0 if never sold',
        units_sold bigint COMMENT 'Units sold; 0 if never sold'
    """,
)
