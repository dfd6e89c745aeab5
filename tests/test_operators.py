"""Tests comparing generic operators with brute-force results on skewed, multi-partition data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    last,
    row_number,
    spark_partition_id,
    when,
)

from balcao.operators import dedupe, graph, joins, ordered, ranking
from balcao.operators.itemsets import Baskets, frequent_itemsets
from balcao.session import literal_table
from tests.compare import assert_tables_equal, sorted_rows

COLUMNS = "team string, id int, amount int"


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.fixture(params=["as small", "as large"])
def either_scale(request):
    if request.param == "as large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark, many_slices):
    """Return a DataFrame with a hot key (about half the rows), null teams and amounts, and ties."""
    rng = random.Random(1)
    teams = ["hot"] * 5 + ["a", "b", "", "z", None]
    amounts = [None, -3, 0, 0, 0, 1, 7, 50]
    rows = [(rng.choice(teams), row_id, rng.choice(amounts)) for row_id in range(600)]
    return literal_table(spark, rng.sample(rows, len(rows)), COLUMNS)


def test_dedupe_keeps_highest_version_with_nulls_lowest(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, None),
        ("a", 2, 1),
        ("a", None, 99),
        (None, 1, 1),
        (None, 1, 1),
    ]
    for input_rows in (rows, rows[::-1]):
        versions_df = literal_table(spark, input_rows, COLUMNS)
        deduped_df = dedupe.dedupe_by_key(versions_df, ["team"], ["id", "amount"])
        assert set(sorted_rows(deduped_df)) == {("a", 2, 1), (None, 1, 1)}
        assert deduped_df.count() == 2


def test_key_versions_distinguishes_duplicates_from_conflicts(spark):
    rows = [("copy", 1, None)] * 3 + [(None, 1, 1), (None, 1, 2), ("single", 1, 1)]
    result_df = dedupe.key_versions(literal_table(spark, rows, COLUMNS), ["team"])
    assert set(sorted_rows(result_df)) == {("copy", 3, 1), (None, 2, 2)}


def test_null_keys_match_in_semi_and_anti_joins_but_not_lookups(spark):
    left_df = literal_table(spark, [("a", 1, 0), (None, 2, 0), ("", 3, 0)], COLUMNS)
    right_df = literal_table(
        spark, [("a", "x"), (None, "y")], "team string, label string"
    )
    assert sorted_rows(joins.matching(left_df, right_df, ["team"]).select("id")) == [
        (1,),
        (2,),
    ]
    assert sorted_rows(
        joins.not_matching(left_df, right_df, ["team"]).select("id")
    ) == [(3,)]
    joined_df = joins.lookup(left_df, right_df, "team").select("id", "label")
    assert sorted_rows(joined_df) == [(1, "x"), (2, None), (3, None)]


@pytest.mark.parametrize("row_count", [0, 5, 600])
def test_global_rank_matches_window_function(skewed, row_count):
    df = skewed.filter(col("id") < row_count)
    order = ranking.desc_with_tiebreak("amount", "id")
    assert_tables_equal(
        ranking.global_rank(df, order, "rank"),
        df.withColumn("rank", row_number().over(Window.orderBy(*order))),
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_totals_and_ranks_match_window_functions(skewed, groups):
    order = ranking.desc_with_tiebreak("amount", "id")
    window = Window.partitionBy(*groups).orderBy(*order)
    assert_tables_equal(
        ordered.running_totals(skewed, {"so_far": col("amount")}, order, groups),
        skewed.withColumn("so_far", F.sum("amount").over(window)),
    )
    assert_tables_equal(
        ranking.rank_within(skewed, groups, order, "rank"),
        skewed.withColumn("rank", row_number().over(window)),
    )


def test_rank_within_distributes_hot_key_across_partitions(skewed):
    ranked_df = ranking.rank_within(skewed, ["team"], ["id"], "rank")
    partition_stats = (
        ranked_df.groupBy(spark_partition_id()).agg(count("*"), F.max("rank")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 600 / 8


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("filled", ["true", "id IN (3, 4, 5, 500)"])
def test_forward_fill_matches_window_function(skewed, include_current, filled):
    df = skewed.withColumn("amount", when(expr(filled), col("amount")))
    window = Window.partitionBy("team").orderBy("id")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    assert_tables_equal(
        ordered.forward_fill(df, "amount", ["id"], ["team"], include_current),
        df.withColumn("amount", last("amount", ignorenulls=True).over(window)),
    )


def test_as_of_join_uses_latest_state_at_or_before_each_event(spark, many_slices):
    states = [
        ("a", 10, 1),
        ("a", 20, None),
        ("a", 30, 3),
        (None, 20, 4),
        ("unused", 1, 5),
    ]
    event_times = [9, 10, 11, 25] + [30] * 40
    events = [
        (team, time, n)
        for team in ("a", "b", None)
        for n, time in enumerate(event_times)
    ]

    def get_state_as_of(team, time):
        prior_states = [
            state for state in states if state[0] == team and state[1] <= time
        ]
        return prior_states[-1][2] if prior_states else None

    joined_df = ordered.as_of_join(
        literal_table(spark, events, "team string, time int, id int"),
        literal_table(spark, states, "team string, time int, price int"),
        ["team"],
        "time",
    )
    assert Counter(sorted_rows(joined_df)) == Counter(
        (*e, get_state_as_of(*e[:2])) for e in events
    )


def test_exact_quantiles_computes_median(skewed):
    amounts_by_team = defaultdict(list)
    for team, _, amount in sorted_rows(skewed.dropna(subset="amount")):
        amounts_by_team[team].append(amount)
    results = ranking.exact_quantiles(
        skewed, ["team"], "amount", {"half": Fraction(1, 2)}
    ).collect()
    medians = {team: (bounds.low + bounds.high) / 2 for team, bounds in results}
    assert medians == {team: median(values) for team, values in amounts_by_team.items()}


def test_top_n_respects_limit_with_ties(skewed):
    order = ranking.desc_with_tiebreak("amount", "id")
    top_df = ranking.top_by_measure(skewed, order, 5, "rank")
    assert_tables_equal(
        top_df,
        ranking.top_by_rank(ranking.global_rank(skewed, order, "rank"), "rank", 5),
    )


def _baskets(spark, transactions, max_rows):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    df = literal_table(spark, rows, "number int, product int")
    return Baskets.gather(df, ["number"], "product", max_rows)


@pytest.mark.parametrize(("max_rows", "min_support"), [(64, 2), (5, 2), (6, 4), (1, 3)])
def test_frequent_itemsets_are_independent_of_large_basket_threshold(
    spark, max_rows, min_support
):
    rng = random.Random(2)
    sizes = [rng.choice((1, 2, 3, 4, 5, 5)) for _ in range(60)] + [7, 7, 8, 12, 20]
    transactions = [rng.choices(range(14), range(14, 0, -1), k=size) for size in sizes]
    transactions += [[0, 1, 12, 13]] * 3 + [[0, 1, 2, 3, 11, 12, 13]]
    baskets = _baskets(spark, transactions, max_rows)

    def count_support(size):
        return Counter(
            s for items in transactions for s in combinations(sorted(set(items)), size)
        )

    assert set(sorted_rows(baskets.item_support())) == {
        (*s, n) for s, n in count_support(1).items()
    }
    for size, itemsets_df in enumerate(
        frequent_itemsets(baskets, min_support, 4), start=2
    ):
        expected_rows = [
            (*itemset, n)
            for itemset, n in count_support(size).items()
            if n >= min_support
        ]
        assert expected_rows
        assert sorted(sorted_rows(itemsets_df)) == sorted(expected_rows)


def test_large_baskets_contribute_to_support_without_pair_explosion(spark):
    transactions = [range(30_000), range(29_998, 60_000), [1, 2], [1, 50_000]]
    (pairs_df,) = frequent_itemsets(_baskets(spark, transactions, 64), 2, 2)
    assert sorted(sorted_rows(pairs_df)) == [(1, 2, 2), (29_998, 29_999, 2)]


def test_connected_components_handles_chain_and_star_graphs(spark, either_scale):
    chain = [(node, node + 1) for node in range(150)]
    star = [(leaf, 1000) for leaf in range(1001, 1100)]
    edges_df = literal_table(
        spark, [*chain, *star, (-1, -2)], "node int, neighbour int"
    )
    members = defaultdict(set)
    for node, component in sorted_rows(graph.connected_components(edges_df)):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-2, -1},
        {*range(151)},
        {*range(1000, 1100)},
    ]


def test_connected_components_avoids_query_plan_explosion_on_long_chain(spark):
    chain_df = spark.range(50_000).selectExpr("id AS node", "id + 1 AS neighbour")
    sizes_df = (
        graph.connected_components(chain_df)
        .groupBy("component")
        .count()
        .drop("component")
    )
    assert sorted_rows(sizes_df) == [(50_001,)]


def test_page_rank_matches_power_iteration(spark, either_scale):
    edges = [(1, 2, 5), (1, 3, 1), (1, 4, 2), (3, 4, 2), (5, 6, 9)]
    directed_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    weighted_degree = {
        node: sum(w for src, _, w in directed_edges if src == node)
        for node in range(1, 7)
    }
    scores = dict.fromkeys(weighted_degree, 1 / 6)
    for _ in range(6):
        contributions = Counter()
        for src, dst, weight in directed_edges:
            contributions[dst] += scores[src] * weight / weighted_degree[src]
        scores = {node: 0.15 / 6 + 0.85 * contributions[node] for node in scores}
    edges_df = literal_table(spark, edges, "node int, neighbour int, weight int")
    ranked_df = graph.page_rank(edges_df, 6, 0.85)
    assert dict(sorted_rows(ranked_df.select("node", "score"))) == pytest.approx(scores)
