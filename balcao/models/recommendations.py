"""Recommend products that each customer has not purchased yet.

A product's score is its expected number of visits from the customer's purchase history, the sum of:

* category affinity: the customer's purchases in the category times the product's share of the
  category's buyers;
* a popularity prior: a few pseudo-purchases times the product's share of all buyers, which also
  handles cold-start customers.

Both terms increase with popularity, so only category or shop-wide best sellers can reach the top k.
Scoring only those candidates gives exactly the same result as scoring every customer-product pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from balcao import policy
from balcao.functions.labels import first_matching_label
from balcao.operators.joins import is_hot_key, lookup, annotate_hot_keys, union_all
from balcao.operators.ranking import desc_with_tiebreak, rank_within, top_within
from balcao.quality.rules import passes_rules
from balcao.silver.products import PRODUCTS
from balcao.sources.scratch import stash

PRIOR_PURCHASES = 3

_RANKS_PER_PAGE = 32
# The shop-wide ranking is keyed on an integer's hash to keep it distinct from the category keys.
_EXPLODE_RANKING_KEYS = "explode(array(xxhash64(category), xxhash64(0))) AS chart"


def product_recommendations(
    sales: DataFrame, products: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top k valid catalogue products that each known customer has not purchased.

    `reason` identifies the largest component of the score.
    """
    catalogue = products.filter(passes_rules(PRODUCTS.rules)).select(
        "product_id",
        coalesce("category", lit(policy.UNKNOWN_PRODUCT_GROUP)).alias("category"),
    )
    purchases = sales.select("customer_id", "product_id").distinct()
    purchases = stash(lookup(purchases, catalogue, "product_id", "inner"))

    candidates = _generate_candidates(
        _customer_affinities(purchases, customers),
        _popularity_rankings(catalogue, purchases),
        k,
    )
    # Co-locate each customer's candidates in one partition, which emits only their top k. Only hot
    # keys (shared accounts) are spread across partitions.
    is_hot_customer = is_hot_key(
        annotate_hot_keys(purchases, ["customer_id"]), "customer_id"
    )
    # Deduplicate with max: a product can come from both rankings, and only the category ranking
    # carries the customer's affinity score.
    unpurchased = (
        union_all([candidates, purchases.withColumn("owned", lit(True))])
        .withColumn("part", when(is_hot_customer, F.hash("product_id")).otherwise(0))
        .repartition("customer_id", "part")
        .groupBy("customer_id", "part", "product_id", "category")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("favourite_category", "best_seller", "owned")
            )
        )
        .filter("owned IS NULL")
    )
    affinity = col("favourite_category")
    popularity = col("best_seller")
    reasons = {
        "never_sold": popularity == 0,
        "favourite_category": affinity >= popularity,
    }
    scored = unpurchased.withColumns(
        {
            "score": affinity + popularity,
            "reason": first_matching_label(reasons, "best_seller"),
        }
    )
    sort_keys = desc_with_tiebreak("score", "product_id")
    return top_within(
        scored, ["customer_id"], sort_keys, k, "recommendation_rank"
    ).select(
        "customer_id",
        "recommendation_rank",
        "product_id",
        "category",
        "score",
        "reason",
    )


def _popularity_rankings(catalogue: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each product's buyer shares and its category and shop-wide `rank`, keyed by `chart`."""
    product_buyers = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    category_buyers = purchases.groupBy("category").agg(
        count("*").alias("category_buyers")
    )
    counts = catalogue.join(product_buyers, "product_id", "left").fillna({"buyers": 0})
    shares = lookup(
        annotate_hot_keys(stash(counts), ["category"]), category_buyers, "category"
    ).select(
        *counts.columns,
        zeroifnull(try_divide("buyers", "category_buyers")).alias("category_share"),
        (col("buyers") / max(purchases.count(), 1)).alias("shop_share"),
    )
    exploded = shares.selectExpr("*", _EXPLODE_RANKING_KEYS)
    return rank_within(
        exploded, ["chart"], desc_with_tiebreak("buyers", "product_id"), "rank"
    )


def _customer_affinities(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each known customer's purchases per category and shop-wide, keyed by `chart`."""
    known_customers = customers.select("customer_id").dropna()
    exploded = purchases.selectExpr("customer_id", _EXPLODE_RANKING_KEYS, "product_id")
    counts = (
        union_all([exploded, known_customers.withColumn("chart", xxhash64(lit(0)))])
        .groupBy("customer_id", "chart")
        .agg(count("product_id").alias("purchases"))
    )
    return lookup(counts, known_customers, "customer_id", "left_semi")


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Select enough top products per customer and ranking to leave k after excluding purchases."""
    # Join rankings by page. Most affinity rows need only one page. A shared account may have bought
    # most of the catalogue and need many, which are then spread across all partitions.
    entry = struct("rank", "product_id", "category", "category_share", "shop_share")
    pages = rankings.groupBy("chart", _page_number("rank").alias("page")).agg(
        collect_list(entry).alias("entries")
    )
    required_pages = affinities.withColumn("depth", col("purchases") + k).withColumn(
        "page", explode(sequence(lit(1), _page_number("depth")))
    )
    n_salts = _salts_for_page(
        int(rankings.sparkSession.conf.get("spark.sql.shuffle.partitions")), k
    )
    salted = required_pages.withColumn("salt", pmod(xxhash64("customer_id"), n_salts))
    replicated_pages = pages.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    # Force a sort-merge join: the planner's size estimate ignores page entries and replication, so
    # a broadcast would be unsafe.
    joined = salted.join(replicated_pages.hint("merge"), ["chart", "page", "salt"])
    entries = joined.select(
        "customer_id", "chart", "purchases", "depth", inline("entries")
    )
    in_category = col("chart") == xxhash64("category")
    affinity = when(in_category, col("purchases") * col("category_share")).otherwise(0)
    return entries.filter("rank <= depth").select(
        "customer_id",
        "product_id",
        "category",
        affinity.alias("favourite_category"),
        (col("shop_share") * PRIOR_PURCHASES).alias("best_seller"),
    )


def _page_number(rank_col: str) -> Column:
    return ceil(col(rank_col) / _RANKS_PER_PAGE)


def _salts_for_page(n_partitions: int, k: int) -> Column:
    """Return the number of salt buckets for a ranking page.

    Every customer needs the top k ranks, so those pages get one bucket per partition. Deeper pages
    are joined less often and get fewer.
    """
    first_rank = (col("page") - 1) * _RANKS_PER_PAGE + 1
    return ceil(n_partitions * k / greatest(first_rank, lit(k)))
