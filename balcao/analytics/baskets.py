"""Market basket analysis. A checkout groups sales with the same customer, timestamp and channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, lit

from balcao.functions.money import total
from balcao.operators.graph import connected_components, page_rank
from balcao.operators.itemsets import Baskets, frequent_itemsets, item_columns
from balcao.operators.joins import lookup, annotate_hot_keys, union_all
from balcao.reports.commercial import revenue_by
from balcao.sources.scratch import checkpoint_rows, stash


def build_baskets(sales: DataFrame) -> Baskets:
    """Build one basket of distinct products per checkout."""
    return Baskets.gather(sales, ["customer_id", "sold_at", "channel"], "product_id")


def product_pairs(baskets: Baskets, min_checkouts: int = 2) -> DataFrame:
    """Return co-purchased product pairs with their `lift` (observed / expected co-occurrence)."""
    (pairs,) = frequent_itemsets(baskets, min_checkouts, max_size=2)
    pair_cols = ("product_a", "product_b")
    pairs = annotate_hot_keys(
        stash(pairs.toDF(*pair_cols, "pair_checkouts")), pair_cols
    )
    support = baskets.item_support()
    pairs = lookup(pairs, support.toDF("product_a", "a_checkouts"), "product_a")
    pairs = lookup(pairs, support.toDF("product_b", "b_checkouts"), "product_b")
    total_checkouts = baskets.arrays.agg(count("*")).scalar()
    lift_denominator = expr("double(a_checkouts) * b_checkouts")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_checkouts",
        "a_checkouts",
        "b_checkouts",
        (
            col("pair_checkouts").cast("double") * total_checkouts / lift_denominator
        ).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_checkouts: int = 5, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Return itemsets within the size range that appear in at least `min_checkouts` checkouts."""
    itemsets_by_size = enumerate(
        frequent_itemsets(baskets, min_checkouts, max_size), start=2
    )
    return union_all(
        itemsets.select(
            concat_ws(",", *item_columns(size)).alias("bundle"),
            lit(size).alias("bundle_size"),
            col("support").alias("checkout_count"),
        )
        for size, itemsets in itemsets_by_size
        if size >= min_size
    )


def find_product_families(sales: DataFrame, min_share_pct: int = 5) -> DataFrame:
    """Assign each sold product to a family: its connected component in the co-purchase graph.

    Two products share an edge if each appears in at least `min_share_pct` percent of the other's
    checkouts. This prevents a best seller from merging the whole catalogue into one component.
    """
    edges = product_pairs(build_baskets(sales)).filter(
        f"pair_checkouts * 100 >= greatest(a_checkouts, b_checkouts) * {min_share_pct}"
    )
    components = connected_components(
        edges.selectExpr("product_a node", "product_b neighbour")
    )
    members = checkpoint_rows(
        revenue_by(sales, "product_id")
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .withColumn("component", coalesce("component", "product_id"))
    )
    families = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"),
        count("*").alias("family_size"),
        total("revenue").alias("family_revenue"),
    )
    members = annotate_hot_keys(members.drop("revenue"), ["component"])
    return lookup(members, families, "component").drop("component")


def compute_product_pagerank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each product in the co-purchase graph, weighted by checkout count."""
    (pairs,) = frequent_itemsets(baskets, min_support=2, max_size=2)
    ranked = page_rank(pairs.toDF("node", "neighbour", "weight"), iterations, damping)
    return ranked.toDF("product_id", "partner_count", "score")
