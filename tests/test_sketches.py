"""Tests that sketch estimates match the exact values within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from balcao.analytics import queries, sketches
from tests.compare import expected, sorted_rows


@pytest.fixture(scope="module", params=["medium_feeds", "awkward_feeds", "empty_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(feeds):
    return expected(feeds, "categorised_sales").to_pylist()


def test_unique_customers(spark, feeds, sales):
    customers = defaultdict(list)
    for sale in sales:
        day = sale["sale_date"]
        for period in (("day", day), ("month", day.replace(day=1)), ("total", None)):
            for channel in (sale["channel"], "ALL"):
                customers[*period, channel].append(sale["customer_id"])

    actual = sorted_rows(queries.approx_unique_customers(spark, feeds))
    assert Counter(row[:3] for row in actual) == Counter(customers.keys())
    for *group, sale_count, estimate in actual:
        assert sale_count == len(customers[*group])
        assert estimate == pytest.approx(len(set(customers[*group])), rel=0.05, abs=2)


def test_ticket_quantiles(spark, feeds, sales):
    tickets = defaultdict(list)
    for sale in sales:
        tickets[sale["category"], sale["channel"]].append(sale["revenue"])

    actual = sorted_rows(queries.approx_ticket_quantiles(spark, feeds))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(t) for group, t in tickets.items()
    }
    for category, channel, _, *estimates in actual:
        exact_values = sorted(
            ticket for ticket in tickets[category, channel] if ticket is not None
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in exact_values
            assert (
                bisect_left(exact_values, estimate)
                <= (quantile + 0.002) * len(exact_values) + 1
            )
            assert (
                bisect_right(exact_values, estimate)
                >= (quantile - 0.002) * len(exact_values) - 1
            )


@pytest.mark.parametrize("channel", ["ecommerce", "loja_fisica"])
def test_best_sellers(spark, feeds, sales, channel):
    exact_counts = Counter(
        sale["product_id"] for sale in sales if sale["channel"] == channel
    )
    actual = (
        queries.approx_best_sellers(spark, feeds)
        .filter(col("channel") == channel)
        .collect()
    )
    top_ids = {row.product_id for row in actual}
    tolerance = max(exact_counts.total() / 10_000, 1)

    assert len(actual) == len(top_ids) == min(len(exact_counts), 100)
    max_excluded_count = max(
        (count for p, count in exact_counts.items() if p not in top_ids), default=0
    )
    for row in actual:
        assert row.channel_sales == exact_counts.total()
        assert abs(row.approx_sales - exact_counts[row.product_id]) <= tolerance
        assert max_excluded_count <= exact_counts[row.product_id] + 2 * tolerance


def test_category_overlap(spark, feeds, sales):
    customers = defaultdict(set)
    for sale in sales:
        customers[sale["category"]].add(sale["customer_id"])

    actual = sorted(sorted_rows(queries.approx_category_overlap(spark, feeds)))
    assert [row[:2] for row in actual] == list(combinations(sorted(customers), 2))
    for a, b, union_size, intersection_size in actual:
        tolerance = max(0.05 * len(customers[a] | customers[b]), 2)
        assert abs(union_size - len(customers[a] | customers[b])) <= tolerance
        assert abs(intersection_size - len(customers[a] & customers[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_distinct_estimates_stay_accurate_beyond_sketch_capacity(spark):
    # Customers 0 to 99,999 buy one product, and customers 60,000 to 159,999 buy the other.
    sales_df = spark.range(200_000).selectExpr(
        "string(if(id < 100000, id, id - 40000)) AS customer_id",
        "string(id div 100000) AS product_id",
        "date'2025-06-01' + int(id div 50000) AS sale_date",
        "'ecommerce' AS channel",
    )
    products = spark.range(2).selectExpr(
        "string(id) AS product_id", "string(id) AS category"
    )
    total_row = (
        sketches.approx_unique_customers(sales_df).filter("grain = 'total'").first()
    )
    overlap = sketches.approx_category_overlap(sales_df, products).first()
    assert total_row.approx_customers == pytest.approx(160_000, rel=0.05)
    assert overlap[2:] == pytest.approx((160_000, 40_000), abs=8000)


def test_best_sellers_returns_k_rows_for_uniform_and_skewed_sales(spark):
    long_tail = spark.range(120_000).selectExpr("string(id) AS product_id")
    heavy_hitters = spark.range(3000).selectExpr(
        "string(int(sqrt(id) / 20)) AS product_id"
    )
    sales_df = long_tail.withColumn("channel", lit("even")).union(
        long_tail.union(heavy_hitters).withColumn("channel", lit("peaked"))
    )
    actual = sketches.approx_best_sellers(sales_df, k=3).collect()
    skewed_counts = {
        row.product_id: row.approx_sales for row in actual if row.channel == "peaked"
    }
    assert skewed_counts == pytest.approx({"0": 401, "1": 1201, "2": 1401}, abs=12)
    assert [row.approx_sales for row in actual if row.channel == "even"] == [1, 1, 1]
