"""Sales, one product per row, with revenue, calendar columns and two catalogue flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, isnotnull, isnull, when

from balcao import policy
from balcao.functions.dates import weekday_columns
from balcao.functions.labels import flag_sold_before_listing
from balcao.functions.money import line_revenue, to_money
from balcao.operators.joins import clear_hot_key_metadata, lookup, annotate_hot_keys
from balcao.operators.sieve import bloom_lookup
from balcao.operators.sizes import is_broadcastable
from balcao.quality.rules import WARN, Rule
from balcao.silver.entity import Entity
from balcao.sources.scratch import stash

# The columns that `with_calendar` sets.
CALENDAR = ("sale_date", "sale_hour", "weekday_num", "weekday")


def _parse(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("unit_price", to_money(col("unit_price")))


def with_calendar(sales: DataFrame) -> DataFrame:
    """Derive the date, hour and weekday columns from `sold_at`."""
    sale_date = col("sold_at").cast("date")
    calendar_cols = {
        "sale_date": sale_date,
        "sale_hour": hour("sold_at"),
        **weekday_columns(sale_date),
    }
    return sales.withColumns(calendar_cols)


def _derive(sales: DataFrame) -> DataFrame:
    revenue = line_revenue(col("quantity"), col("unit_price"))
    return with_calendar(sales).withColumn("revenue", revenue)


def is_registered() -> Column:
    """Return a predicate for registered products: those with a `created_at` in the catalogue."""
    return isnotnull("created_at")


def flag_sales(sales: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Set `product_registered` and `sold_before_listing` on every sale.

    Any additional product `columns` are fetched in the same join.
    """
    created_at = col("created_at")
    flags = {
        "product_registered": is_registered(),
        "sold_before_listing": flag_sold_before_listing(col("sold_at"), created_at),
    }
    listings = products.select("product_id", "created_at", *columns)
    joined = lookup(annotate_hot_keys(sales, ["product_id"]), listings, "product_id")
    return joined.withColumns(flags).drop("created_at")


def flag_many_sales(
    sales: DataFrame, products: DataFrame, raw_sales: DataFrame
) -> DataFrame:
    """Flag sales like `flag_sales`, joining only products that were ever sold while unlisted.

    These are usually few enough to broadcast; otherwise a Bloom filter limits the shuffle to
    roughly their sales. They are identified from `raw_sales`, which must be stored rows that
    include at least each sale's `product_id` and `sold_at`.
    """
    if is_broadcastable(raw_sales):
        return flag_sales(sales, products)
    first_sales = (
        clear_hot_key_metadata(raw_sales)
        .groupBy("product_id")
        .agg(F.min("sold_at").alias("first_sale"))
    )
    listings = lookup(
        first_sales, products.select("product_id", "created_at"), "product_id"
    )
    late_listings = listings.filter("(created_at <= first_sale) IS NOT TRUE")
    late_listings = stash(
        late_listings.selectExpr("product_id", "created_at", "true AS _late")
    )

    sold_at = col("sold_at")
    created_at = col("created_at")
    listed_by_first_sale = isnotnull("product_id") & isnull("_late")
    false_if_listed = when(listed_by_first_sale, when(sold_at.isNotNull(), False))
    flags = {
        "product_registered": listed_by_first_sale | is_registered(),
        "sold_before_listing": false_if_listed.otherwise(
            flag_sold_before_listing(sold_at, created_at)
        ),
    }
    joined = bloom_lookup(
        annotate_hot_keys(sales, ["product_id"]), late_listings, ["product_id"]
    )
    return joined.withColumns(flags).drop("created_at", "_late")


SALES = Entity(
    name="sales",
    key=("sale_id",),
    precedence=(
        "sold_at",
        "customer_id",
        "product_id",
        "channel",
        "quantity",
        "unit_price",
    ),
    columns=(
        "sale_id",
        "sold_at",
        "sale_date",
        "sale_hour",
        "weekday_num",
        "weekday",
        "customer_id",
        "product_id",
        "channel",
        "quantity",
        "unit_price",
        "revenue",
        "product_registered",
        "sold_before_listing",
    ),
    # Rule names match those used in the business's data quality reports.
    rules=(
        Rule("id_venda_preenchido", "sale_id IS NOT NULL"),
        Rule("data_venda_preenchida", "sold_at IS NOT NULL"),
        Rule("id_cliente_preenchido", "customer_id IS NOT NULL"),
        Rule("id_produto_preenchido", "product_id IS NOT NULL"),
        Rule("quantidade_preenchida", "quantity IS NOT NULL"),
        Rule("preco_unitario_preenchido", "unit_price IS NOT NULL"),
        Rule("quantidade_positiva", "quantity > 0"),
        Rule("preco_unitario_positivo", "unit_price > 0"),
        Rule("canal_venda_valido", f"channel IN ('{policy.ONLINE}', '{policy.STORE}')"),
        Rule("produto_cadastrado", "product_registered", WARN),
        Rule("venda_depois_do_cadastro", "NOT sold_before_listing", WARN),
    ),
    # Both keys are skewed: by a best-selling product and by the stores' walk-in customer account.
    foreign_keys=("product_id", "customer_id"),
    parse=_parse,
    derive=_derive,
    flag=flag_sales,
    flag_many=flag_many_sales,
    rarely_repeated=True,
    partitioned_by="sale_date",
)
