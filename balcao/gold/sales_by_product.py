"""Sales totals and revenue ranks per product, including products missing from the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_sum

from balcao import policy
from balcao.functions.money import rounded_mean, to_amount
from balcao.gold.table import GoldTable
from balcao.operators.joins import lookup
from balcao.operators.ranking import global_rank, desc_with_tiebreak, rank_within
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES

_PLACEHOLDERS = {
    "product_name": policy.UNKNOWN_PRODUCT_NAME,
    "category": policy.UNKNOWN_PRODUCT_GROUP,
    "brand": policy.UNKNOWN_PRODUCT_GROUP,
}


def join_product_attributes(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Join the given product attributes (name, category or brand), with placeholders for nulls."""
    enriched = lookup(df, products.select("product_id", *columns), "product_id")
    return fill_missing_attributes(enriched, *columns)


def fill_missing_attributes(df: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in the given product attributes (name, category or brand) with placeholders."""
    return df.withColumns(
        {name: coalesce(name, lit(_PLACEHOLDERS[name])) for name in columns}
    )


def aggregate_product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per `product_id`, so best sellers cannot skew downstream joins.

    `earned` is the exact sum, which may overflow the stored amount type.
    """
    return sales.groupBy("product_id").agg(
        count("*").alias("sale_count"),
        try_sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("earned"),
        rounded_mean("revenue").alias("avg_ticket"),
    )


def enrich_product_sales(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add `revenue`, name, category and brand to the output of `aggregate_product_sales`."""
    totals = product_sales.withColumn("revenue", to_amount(col("earned"))).drop(
        "earned"
    )
    return join_product_attributes(
        totals, products, "product_name", "category", "brand"
    )


def compute_product_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by product and add the product attributes, without ranking."""
    return enrich_product_sales(aggregate_product_sales(sales), products)


def rank_products(totals: DataFrame) -> DataFrame:
    """Add `revenue_rank` and `category_rank` to product totals."""
    ranked = global_rank(
        totals, desc_with_tiebreak("revenue", "product_id"), "revenue_rank"
    )
    return rank_within(ranked, ["category"], ["revenue_rank"], "category_rank")


def sales_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product sold, ranked by revenue overall and within its category."""
    return rank_products(compute_product_totals(sales, products))


SALES_BY_PRODUCT = GoldTable(
    name="sales_by_product",
    inputs=(SALES.table, PRODUCTS.table),
    build=sales_by_product,
    columns="""
        product_id string COMMENT 'Product sold, whether or not the catalogue lists it',
        product_name string COMMENT 'Catalogue name, or a placeholder',
        category string COMMENT 'Catalogue category, or a placeholder',
        brand string COMMENT 'Catalogue brand, or a placeholder',
        sale_count bigint COMMENT 'Number of sales',
        units_sold bigint COMMENT 'Units sold',
        revenue decimal(18,2) COMMENT 'Revenue in reais',
        avg_ticket decimal(18,2) COMMENT 'Mean revenue per sale, in reais',
        revenue_rank int COMMENT 'Rank by revenue among all products; the smaller id wins a tie',
        category_rank int COMMENT 'Rank by revenue within the category'
    """,
)
