"""Tests for the storage format and invariants of silver and gold tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import rand

from balcao.gold import queries as gold
from balcao.gold.price_competitiveness import compute_market_positions
from balcao.gold.sales_by_product import sales_by_product
from balcao.reports import commercial
from balcao.reports.commercial import Selection
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.layer import ENTITIES, SilverViews
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.feeds import FeedFolder
from balcao.sources.states import state_dimension
from tests.compare import assert_tables_equal, expected, sorted_rows
from tests.samples import make_feed_df, product, quote, sale


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_silver_ignores_row_order_duplicates_and_ansi_mode(
    spark, awkward_feeds, configure, entity
):
    read_export = FeedFolder(spark, awkward_feeds).export

    def duplicate_and_shuffle(feed):
        return (
            read_export(feed)
            .union(read_export(feed))
            .repartition(5)
            .sortWithinPartitions(rand(1))
        )

    baseline = SilverViews(read_export).table(entity).toArrow()
    configure({"spark.sql.ansi.enabled": "false"})
    assert_tables_equal(SilverViews(duplicate_and_shuffle).table(entity), baseline)


def test_state_dimension_contains_all_states(spark, empty_feeds):
    assert_tables_equal(
        state_dimension(spark), expected(empty_feeds, "brazilian_states")
    )


def test_unknown_products_rank_separately_with_id_tiebreaker(spark):
    raw_sales = [
        sale("S1", product_id="Y"),
        sale("S2", product_id=None),
        sale("S3", product_id="X"),
    ]
    ranked_df = sales_by_product(
        SALES.current(make_feed_df(spark, "raw_sales", raw_sales)),
        PRODUCTS.build(make_feed_df(spark, "raw_products", [product(None)])),
    )
    assert sorted_rows(
        ranked_df.select("revenue_rank", "category_rank", "product_id", "category")
    ) == [
        (1, 1, "X", "Não cadastrado"),
        (2, 2, "Y", "Não cadastrado"),
        (3, 3, None, "Não cadastrado"),
    ]


def test_price_position_uses_rounded_market_average(spark):
    quotes = [
        quote(competitor_price=10.0),
        quote(competitor="Loja B", competitor_price=10.01),
    ]
    positions = compute_market_positions(
        PRODUCTS.build(
            make_feed_df(
                spark, "raw_products", [product(current_price=10.01), product("P2")]
            )
        ),
        QUOTES.current(make_feed_df(spark, "raw_quotes", [*quotes, quote("unlisted")])),
    )
    actual_df = positions.select("product_id", "market_avg", "price_position")
    assert sorted_rows(actual_df) == [("P1", Decimal("10.01"), "NA_MEDIA")]


@pytest.mark.parametrize(
    ("selection", "revenue"),
    [
        (Selection(), 23300),
        (Selection(["ecommerce", "loja_fisica"]), 23300),
        (Selection(first_date=date(2025, 5, 5)), 23200),
        (Selection(["ecommerce"], last_date=date(2025, 4, 7)), 100),
    ],
)
def test_chart_totals_match_filtered_revenue(spark, tidy_feeds, selection, revenue):
    charts = commercial.filtered_charts(
        gold.sales_by_time(spark, tidy_feeds), selection
    )
    totals = dict(sorted_rows(commercial.revenue_by(charts, "chart")))
    assert totals == dict.fromkeys(("channel", "weekday", "date", "hour"), revenue)


def test_revenue_by_category_applies_optional_product_limit(spark, tidy_feeds):
    product_sales = gold.sales_by_product(spark, tidy_feeds)
    assert dict(sorted_rows(commercial.revenue_by_category(product_sales, 1))) == {
        "Jardim": 23000
    }
    unfiltered_df = commercial.revenue_by_category(product_sales, None)
    assert dict(sorted_rows(unfiltered_df)) == {"Jardim": 23000, "Casa": 300}
