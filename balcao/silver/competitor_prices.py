"""The latest quote per product and competitor, with implausibly low prices flagged."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from balcao.functions.dates import parse_timestamp
from balcao.functions.labels import flag_suspect_price
from balcao.functions.money import to_money
from balcao.operators.joins import lookup
from balcao.quality.rules import WARN, Rule
from balcao.silver.entity import Entity


def _parse(raw_df: DataFrame, strict_times: bool = False) -> DataFrame:
    return raw_df.withColumns(
        {
            "competitor_price": to_money(col("competitor_price")),
            "collected_at": parse_timestamp(col("collected_at"), strict_times),
        }
    )


def attach_own_price(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Add `our_price` and `suspect_price` to every quote; both are null for unknown products."""
    prices = products.selectExpr("product_id", "current_price AS our_price")
    is_suspect = flag_suspect_price(col("competitor_price"), col("our_price"))
    return lookup(quotes, prices, "product_id").withColumn("suspect_price", is_suspect)


def flag_quotes(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Set `suspect_price` on every quote."""
    return attach_own_price(quotes, products).drop("our_price")


QUOTES = Entity(
    name="competitor_prices",
    key=("product_id", "competitor"),
    precedence=("collected_at", "competitor_price"),
    columns=(
        "product_id",
        "competitor",
        "competitor_price",
        "collected_at",
        "suspect_price",
    ),
    # Rule names match those used in the business's data quality reports.
    rules=(
        Rule("id_produto_preenchido", "product_id IS NOT NULL"),
        Rule("preco_positivo", "competitor_price > 0"),
        Rule("preco_plausivel", "NOT suspect_price", WARN),
    ),
    parse=_parse,
    flag=flag_quotes,
    # Quotes are ordered by event time, so a late-arriving quote does not override a newer one.
    corrected_by_updates=False,
)

# Variant of QUOTES that fails the job on an unparseable `collected_at` instead of returning null.
STRICT_QUOTES = replace(QUOTES, parse=partial(_parse, strict_times=True))
