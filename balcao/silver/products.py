"""The product catalogue, with trimmed names, decimal prices and price bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from balcao.functions.labels import price_band
from balcao.functions.money import to_money
from balcao.quality.rules import Rule
from balcao.silver.entity import Entity


def _parse(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("current_price", to_money(col("current_price")))


def _derive(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "product_name": trim("product_name"),
            "price_band": price_band(col("current_price")),
        }
    )


PRODUCTS = Entity(
    name="products",
    key=("product_id",),
    precedence=("created_at", "product_name", "category", "brand", "current_price"),
    columns=(
        "product_id",
        "product_name",
        "category",
        "brand",
        "current_price",
        "created_at",
        "price_band",
    ),
    # Rule names match those used in the business's data quality reports.
    rules=(
        Rule("id_produto_preenchido", "product_id IS NOT NULL"),
        Rule("preco_atual_positivo", "current_price > 0"),
    ),
    parse=_parse,
    derive=_derive,
)
