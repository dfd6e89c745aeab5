"""Exact frequent itemset mining with Apriori (Agrawal and Srikant, 1994), for any basket size.

A small basket is stored as one array and its candidates are generated in place: only frequent
itemsets are extended with the items that follow them. A basket over `MAX_ARRAY_ROWS` is stored as
rows and is not expanded exhaustively. It is probed for the candidates from small baskets, and only
items that reach minimum support in large baskets alone are combined directly. The cost of one very
large basket is therefore roughly linear in its rows, and it still counts fully towards support.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from balcao.operators.joins import lookup, annotate_hot_keys, union_all
from balcao.operators.ranking import top_within
from balcao.operators.sizes import is_broadcastable_count
from balcao.sources.scratch import checkpoint_rows, stash

MAX_ARRAY_ROWS = 64


def item_columns(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's items, in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items.

    Attributes:
        arrays: One row per basket, with its sorted `items`, or null if the basket is large.
        large: One row per `basket` and `item` of the large baskets, or None if there are none.
    """

    arrays: DataFrame
    large: DataFrame | None

    @classmethod
    def gather(
        cls,
        df: DataFrame,
        basket_keys: Sequence[str],
        item_column: str,
        max_rows: int = MAX_ARRAY_ROWS,
    ) -> "Baskets":
        """Group rows into baskets by `basket_keys`. Items must not be null."""
        # One row beyond the maximum is enough to detect a large basket.
        truncated = top_within(
            df.select(*basket_keys, item_column),
            basket_keys,
            [item_column],
            max_rows + 1,
            "_row",
        )
        is_large = F.max("_row") > max_rows
        baskets = checkpoint_rows(
            truncated.groupBy(*basket_keys)
            .agg(
                when(~is_large, sort_array(collect_set(item_column))).alias("items"),
                when(is_large, struct(*basket_keys)).alias("_large"),
            )
            .drop(*basket_keys)
        )
        large_keys = baskets.filter("items IS NULL").selectExpr("_large AS basket")
        if large_keys.isEmpty():
            return cls(baskets.select("items"), None)
        basket_items = df.select(
            struct(*basket_keys).alias("basket"), col(item_column).alias("item")
        )
        large_baskets = lookup(basket_items, stash(large_keys), "basket", "left_semi")
        return cls(baskets.select("items"), stash(large_baskets.distinct()))

    def item_support(self) -> DataFrame:
        """Return the `support` of each `item`: the number of baskets that contain it."""
        basket_items = self.arrays.select(explode("items").alias("item"))
        if self.large is not None:
            basket_items = basket_items.union(self.large.select("item"))
        return basket_items.groupBy("item").agg(count("*").alias("support"))


def frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the itemsets with `support` >= `min_support`, for each size from 2 to `max_size`."""
    prefixes = _extend(baskets.arrays.selectExpr("items AS rest"), item_columns(1))
    tracker = (
        None
        if baskets.large is None
        else _LargeBasketTracker(baskets.large, min_support)
    )
    for size in range(2, max_size + 1):
        columns = item_columns(size)
        candidates = _extend(prefixes, columns)
        support_counts = candidates.groupBy(*columns).agg(count("*").alias("support"))
        if tracker:
            support_counts = tracker.add_support(
                checkpoint_rows(support_counts), columns
            )
        frequent = support_counts.filter(col("support") >= min_support)
        if size < max_size:
            frequent = stash(frequent)
            prefixes = checkpoint_rows(
                _filter_frequent(candidates.filter("size(rest) > 0"), frequent, columns)
            )
        yield frequent


def _filter_frequent(
    candidates: DataFrame, frequent: DataFrame, columns: list[str]
) -> DataFrame:
    """Keep the candidates that appear in the materialized frequent itemsets.

    Hot keys are detected and salted on the whole itemset. A best seller is the first item of about
    as many itemsets as there are items, so salting on it would replicate them all to every task.
    """
    itemset_hash = xxhash64(*columns).alias("_itemset")
    frequent_keys = frequent.select(itemset_hash, *columns)
    # Itemsets compress so well that file size is a poor estimate of their in-memory size.
    if not is_broadcastable_count(
        frequent.sparkSession, frequent.count() * len(columns)
    ):
        frequent_keys = frequent_keys.hint("merge")
    annotated = annotate_hot_keys(candidates.select("*", itemset_hash), ["_itemset"])
    return lookup(
        annotated, frequent_keys, frequent_keys.columns, "left_semi", salt_by="rest"
    ).drop("_itemset")


def _extend(prefixes: DataFrame, columns: list[str]) -> DataFrame:
    """Extend each prefix with every item in `rest`, keeping the later items as the new `rest`."""
    *prefix_columns, last_column = columns
    exploded = prefixes.select(
        *prefix_columns, "rest", posexplode("rest").alias("position", last_column)
    )
    return exploded.selectExpr(
        *columns, "slice(rest, position + 2, size(rest)) AS rest"
    )


class _LargeBasketTracker:
    """Tracks the candidate itemsets in each large basket, one itemset size at a time.

    An item or itemset is common if it occurs in at least `min_support` large baskets, and rare
    otherwise. An itemset with a rare subset can be frequent only if a small basket contains it too.
    """

    _BLOCK_ITEMS = 1024

    def __init__(self, basket_items: DataFrame, min_support: int):
        self._min_support = min_support
        self._members = self._mark_common(basket_items, ["item"])
        self._held = self._members.select("basket", col("item").alias("item_1"))

    def add_support(self, candidates: DataFrame, columns: list[str]) -> DataFrame:
        """Add large-basket support to the small-basket counts for the next itemset size."""
        *prefix_columns, last_column = columns
        prefixes = self._mark_common(self._held, prefix_columns)
        last_items = self._members.withColumnRenamed("item", last_column)
        probed = self._probe(candidates.select(*columns), prefixes, last_items)
        combined = self._combine(
            prefixes.filter("common"), last_items.filter("common"), columns
        )
        occurrences = stash(probed.unionByName(combined))
        support_counts = checkpoint_rows(
            union_all(
                [candidates, occurrences.select(*columns, lit(1).alias("support"))]
            )
            .groupBy(*columns)
            .agg(F.sum("support").alias("support"))
        )
        frequent = support_counts.filter(col("support") >= self._min_support)
        self._held = lookup(occurrences, frequent, columns, "left_semi")
        return support_counts

    def _mark_common(self, occurrences: DataFrame, columns: list[str]) -> DataFrame:
        common_flags = occurrences.groupBy(*columns).agg(
            (count("*") >= self._min_support).alias("common")
        )
        return stash(lookup(occurrences, common_flags, columns))

    @staticmethod
    def _probe(
        candidates: DataFrame, prefixes: DataFrame, last_items: DataFrame
    ) -> DataFrame:
        """Look up each candidate in the few baskets that contain its rare prefix or last item."""
        *prefix_columns, last_column = candidates.columns
        by_prefix = lookup(
            candidates, prefixes.filter("NOT common"), prefix_columns, "inner"
        )
        by_last_item = lookup(
            candidates, last_items.filter("NOT common"), last_column, "inner"
        )
        matches = [
            lookup(by_prefix, last_items, ["basket", last_column], "left_semi"),
            lookup(
                by_last_item,
                prefixes.filter("common"),
                ["basket", *prefix_columns],
                "left_semi",
            ),
        ]
        return union_all(matches).drop("common")

    def _combine(
        self, prefixes: DataFrame, last_items: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Join prefixes to items within each basket, with one block of items per task."""
        *prefix_columns, last_column = columns
        block_counts = last_items.groupBy("basket").agg(
            ceil(count("*") / self._BLOCK_ITEMS).alias("n")
        )
        replicated_prefixes = lookup(
            prefixes, block_counts, "basket", "inner"
        ).selectExpr("basket", *prefix_columns, "explode(sequence(0, n - 1)) AS block")
        bucketed_items = lookup(last_items, block_counts, "basket").selectExpr(
            "basket", last_column, f"pmod(xxhash64({last_column}), n) AS block"
        )
        joined = lookup(
            replicated_prefixes, bucketed_items, ["basket", "block"], "inner"
        )
        return joined.filter(f"{prefix_columns[-1]} < {last_column}").drop("block")
