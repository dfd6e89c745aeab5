"""Diagnostic reports for investigating data quality issues flagged by a rule or an audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_diff,
    expr,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    struct,
    translate,
    try_element_at,
    zeroifnull,
)

from balcao import policy
from balcao.functions.dates import parse_timestamp
from balcao.functions.money import zero_if_null, to_amount, total
from balcao.operators.dedupe import key_versions
from balcao.operators.joins import lookup, union_all
from balcao.quality.rules import rule_violations
from balcao.silver.layer import ENTITIES, SilverViews
from balcao.sources.feeds import Load
from balcao.sources.scratch import checkpoint_rows

# The free-text columns of each feed that reports group by.
_LABEL_COLUMNS = {
    "products": ("category", "brand"),
    "customers": ("country",),
    "sales": ("channel",),
    "competitor_prices": ("competitor",),
}
# For columns with a fixed set of allowed values, maps normalized spellings to canonical labels.
_KNOWN_LABELS = {
    "channel": {policy.ONLINE: policy.ONLINE, policy.STORE: policy.STORE},
    "country": {
        "br": "Brasil",
        "bra": "Brasil",
        "brasil": "Brasil",
        "brazil": "Brasil",
    },
}
_ACCENT_TRANSLATION = ("áàâãäçéèêëíìîïñóòôõöúùûü", "aaaaaceeeeiiiinooooouuuu")


def expectation_metrics(silver: SilverViews) -> DataFrame:
    """Count the rows in a load that violate each rule of each silver table."""
    return union_all(
        rule_violations(df, entity.rules).select(
            lit(entity.name).alias("table_name"), "*"
        )
        for entity, df in silver.tables().items()
    )


def duplicate_keys(load_feed: Load) -> DataFrame:
    """Return the duplicate keys in each raw feed. A `version_count` of 1 means exact duplicates."""
    duplicates = union_all(
        key_versions(load_feed(entity.name), entity.key)
        .withColumnRenamed(entity.key[0], "key_id")
        .withColumn("feed", lit(entity.name))
        for entity in ENTITIES
    )
    return duplicates.select(
        "feed", "key_id", "competitor", "row_count", "version_count"
    )


def unreadable_quote_times(raw_quotes: DataFrame) -> DataFrame:
    """Count unparseable `collected_at` values by competitor and format pattern.

    These quotes rank below all others from the same competitor during deduplication, so a
    collector that sends them needs fixing. The `shape` column masks every digit as 9.
    """
    raw_timestamp = col("collected_at")
    return (
        raw_quotes.filter(parse_timestamp(raw_timestamp).isNull())
        .groupBy(
            "competitor", regexp_replace(raw_timestamp, "[0-9]", "9").alias("shape")
        )
        .agg(count("*").alias("quote_count"), F.min(raw_timestamp).alias("example"))
    )


def label_variants(load_feed: Load) -> DataFrame:
    """Return non-canonical label spellings, which show up as separate groups in reports.

    Labels are matched ignoring case, accents and whitespace. The canonical spelling is the most
    frequent in the raw data, with ties broken by sort order. Channels and countries use a fixed
    set of allowed values instead: any other value is listed, with a null `usual_label` if it
    maps to none of them.
    """
    labels = union_all(
        load_feed(feed)
        .withColumn("feed", lit(feed))
        .unpivot("feed", cols, "column_name", "label")
        for feed, cols in _LABEL_COLUMNS.items()
    )
    stripped = regexp_replace(lower("label"), r"[\s\p{Z}\p{M}]", "")
    normalized = translate(stripped, *_ACCENT_TRANSLATION)
    label_mapping = {
        f"{c}:{alias}": label
        for c in _KNOWN_LABELS
        for alias, label in _KNOWN_LABELS[c].items()
    }
    known_label = try_element_at(
        map_from_arrays(lit(list(label_mapping)), lit(list(label_mapping.values()))),
        concat_ws(":", "column_name", normalized),
    )
    label_counts = checkpoint_rows(
        labels.dropna()
        .groupBy("feed", "column_name", "label")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {"known": known_label, "meaning": coalesce(known_label, normalized)}
        )
    )
    group_keys = ["feed", "column_name", "meaning"]
    is_candidate = ~col("column_name").isin(*_KNOWN_LABELS) | (
        col("label") == col("known")
    )
    most_frequent = F.min(struct(-col("row_count"), "label", "row_count")).alias(
        "usual"
    )
    canonical_labels = (
        label_counts.filter(is_candidate).groupBy(*group_keys).agg(most_frequent)
    )
    variants = lookup(label_counts, canonical_labels, group_keys).select(
        "feed",
        "column_name",
        "label",
        "row_count",
        coalesce("known", "usual.label").alias("usual_label"),
        zeroifnull("usual.row_count").alias("usual_row_count"),
    )
    return variants.filter("label IS DISTINCT FROM usual_label")


def orphan_references(
    sales: DataFrame, quotes: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return product and customer IDs in sales or quotes that have no matching dimension row.

    References are aggregated by ID before the anti join to avoid skew from hot keys.
    """
    sale_refs = sales.selectExpr(
        "revenue",
        """stack(2, 'sale_product', 'product', product_id,
                    'sale_customer', 'customer', customer_id) AS (link, kind, id)""",
    )
    quote_refs = quotes.selectExpr(
        "'quote_product' link", "'product' kind", "product_id id"
    )
    referenced_ids = (
        union_all([sale_refs, quote_refs])
        .filter("id IS NOT NULL")
        .groupBy("link", "kind", "id")
        .agg(count("*").alias("row_count"), total("revenue").alias("revenue"))
    )
    dimension_ids = products.selectExpr("'product' kind", "product_id id").union(
        customers.selectExpr("'customer' kind", "customer_id id")
    )
    return referenced_ids.join(dimension_ids, ["kind", "id"], "left_anti").selectExpr(
        "link", "id AS missing_id", "row_count", "revenue"
    )


def sales_before_listing(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize sales that predate each product's creation, with the largest gap in days."""
    return (
        lookup(
            sales, products.select("product_id", "created_at"), "product_id", "inner"
        )
        .filter("sold_at < created_at")
        .groupBy("product_id", "created_at")
        .agg(
            F.min("sold_at").alias("first_sold_at"),
            date_diff("created_at", F.min("sold_at")).alias("lead_days"),
            count("*").alias("sale_count"),
            total("revenue").alias("revenue"),
        )
    )


def reconcile_by_day(sales_by_time: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the dates and channels where gold and silver sale counts or revenue differ.

    A union followed by an aggregation handles null keys and unmatched dates without a join.
    """
    keys = ("sale_date", "channel")
    gold = sales_by_time.selectExpr(
        *keys, "sale_count AS gold_sales", "revenue AS gold_revenue"
    )
    silver = sales.selectExpr(*keys, "1 AS silver_sales", "revenue AS silver_revenue")
    return (
        union_all([gold, silver])
        .groupBy(*keys)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("gold_sales", "silver_sales")
            ),
            *(
                zero_if_null(total(name)).alias(name)
                for name in ("gold_revenue", "silver_revenue")
            ),
        )
        .withColumn(
            "revenue_difference", to_amount(expr("silver_revenue - gold_revenue"))
        )
        .filter("gold_sales != silver_sales OR revenue_difference != 0")
    )
