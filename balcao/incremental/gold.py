"""Propagate silver changes to the gold tables, and report segment and price position changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, isnull, lit

from balcao import policy
from balcao.functions.labels import first_matching_label
from balcao.gold.customer_segments import (
    CUSTOMER_SEGMENTS,
    join_purchase_history,
    rank_customers,
)
from balcao.gold.price_competitiveness import (
    PRICE_COMPETITIVENESS,
    join_product_sales,
    compute_market_positions,
)
from balcao.gold.sales_by_product import (
    SALES_BY_PRODUCT,
    enrich_product_sales,
    rank_products,
)
from balcao.gold.sales_by_time import SALES_BY_TIME, sales_by_time
from balcao.gold.sales_detail import BUYER_DETAILS, PRODUCT_DETAILS, SALES_DETAIL
from balcao.incremental.buyers import (
    BUYER,
    buyer_ledger,
    concerned_buyers,
    revised_buyers,
)
from balcao.incremental.merge import Change
from balcao.incremental.products import (
    to_product_sales,
    product_ledger,
    update_product_aggregates,
)
from balcao.operators.joins import matching, not_matching, annotate_hot_keys, union_all
from balcao.session import run_concurrently
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.customers import CUSTOMERS
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.partitions import Dates
from balcao.sources.warehouse import Release

CUSTOMER_AGGREGATES_TABLE = "working.buyer_ledger"
PRODUCT_AGGREGATES_TABLE = "working.product_ledger"


def update_sales_by_time(release: Release, sales_change: Change) -> None:
    """Overwrite the date partitions with added or removed sales, reading only those dates' sales.

    Partitions are fully recomputed rather than adjusted, to keep distinct customer counts exact. A
    full refresh writes this small table unpartitioned, so the first update partitions it by date.
    """
    table = SALES_BY_TIME.table
    dates = Dates.of(sales_change.rows(), "sale_date")
    if not dates:
        return
    if not release.entry(table).partitioned_by:
        release.write(table, release.read(table), dates.column)
    recomputed = sales_by_time(dates.select(release.read(SALES.table)))
    SALES_BY_TIME.write_dates(release, recomputed, dates)


def initialize_customer_aggregates(release: Release) -> None:
    """Build the customer aggregates table from all sales in the release."""
    _write_aggregates(
        release, CUSTOMER_AGGREGATES_TABLE, buyer_ledger(release.read(SALES.table))
    )


def update_customer_segments(release: Release, sales_change: Change) -> DataFrame:
    """Update the segments after sales and customer changes, and return each customer's movement.

    The change is applied to the stored aggregates, so only sales partitions with a removed row are
    read. The first update after a full refresh initialises the aggregates from all sales.
    """
    if release.base.is_current(CUSTOMER_AGGREGATES_TABLE):
        aggregates = release.read(CUSTOMER_AGGREGATES_TABLE)
        affected_keys = concerned_buyers(sales_change)
        updated = revised_buyers(
            matching(aggregates, affected_keys, BUYER),
            sales_change,
            release.read(SALES.table),
        )
        unchanged = not_matching(aggregates, affected_keys, BUYER)
        _write_aggregates(
            release, CUSTOMER_AGGREGATES_TABLE, unchanged.unionByName(updated)
        )
    else:
        initialize_customer_aggregates(release)

    table = CUSTOMER_SEGMENTS.table
    history = release.read(CUSTOMER_AGGREGATES_TABLE).drop("days")
    totals = join_purchase_history(release.read(CUSTOMERS.table), history)
    CUSTOMER_SEGMENTS.write(release, rank_customers(totals))
    new_segments = release.read(table)
    return compute_segment_movements(
        release.base.read_or_empty(table, new_segments), new_segments
    )


def update_product_tables(release: Release, sales_change: Change) -> None:
    """Overwrite both product-grain tables, since any update can change their ranks and prices.

    The change is applied to the stored aggregates, so the sales table is not read. The first
    update after a full refresh initialises the aggregates from all sales.
    """
    if release.base.is_current(PRODUCT_AGGREGATES_TABLE):
        aggregates = update_product_aggregates(
            release.read(PRODUCT_AGGREGATES_TABLE), sales_change
        )
    else:
        aggregates = product_ledger(release.read(SALES.table))
    _write_aggregates(release, PRODUCT_AGGREGATES_TABLE, aggregates)

    totals = to_product_sales(release.read(PRODUCT_AGGREGATES_TABLE))
    products = release.read(PRODUCTS.table)
    positions = compute_market_positions(products, release.read(QUOTES.table))
    run_concurrently(
        release.spark,
        lambda: SALES_BY_PRODUCT.write(
            release, rank_products(enrich_product_sales(totals, products))
        ),
        lambda: PRICE_COMPETITIVENESS.write(
            release, join_product_sales(positions, totals)
        ),
    )


def update_sales_detail(
    release: Release,
    sales_change: Change,
    product_change: Change,
    old_segments: DataFrame,
) -> None:
    """Overwrite the date partitions where a sale or its product or customer attributes changed."""
    all_sales, catalogue, segments = map(release.read, SALES_DETAIL.inputs)
    customer_change = Change.between(
        old_segments.select(*BUYER_DETAILS), segments.select(*BUYER_DETAILS)
    )
    all_sales = annotate_hot_keys(all_sales, SALES.foreign_keys)
    affected_dfs = (
        sales_change.rows(),
        matching(
            all_sales, product_change.of_columns(*PRODUCT_DETAILS).added, PRODUCTS.key
        ),
        matching(all_sales, customer_change.added, BUYER),
    )
    if dates := Dates.of(
        union_all(df.select("sale_date") for df in affected_dfs), "sale_date"
    ):
        detail = SALES_DETAIL.build(dates.select(all_sales), catalogue, segments)
        SALES_DETAIL.write_dates(release, detail, dates)


def compute_segment_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each current customer's old and new segment, labelling it NEW, UP, DOWN or SAME."""
    previous = before.selectExpr(
        "customer_id old_id", "revenue old_revenue", "segment old_segment"
    )
    segment_order = lit(list(policy.SEGMENTS))
    rank, old_rank = (
        array_position(segment_order, col(c)) for c in ("segment", "old_segment")
    )
    conditions = {
        "NEW": isnull("old_segment"),
        "UP": rank < old_rank,
        "DOWN": rank > old_rank,
    }
    return after.join(previous, expr("customer_id <=> old_id"), "left").select(
        "customer_id",
        "purchase_count",
        "revenue",
        "segment",
        "old_revenue",
        "old_segment",
        first_matching_label(conditions, "SAME").alias("movement"),
    )


def detect_position_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return products whose market position is new or changed, with the old and new prices."""

    def select_with_prefix(positions: DataFrame, prefix: str) -> DataFrame:
        return positions.selectExpr(
            "product_id",
            f"our_price AS {prefix}_price",
            f"market_avg AS {prefix}_market_avg",
            f"price_position AS {prefix}_position",
        )

    return (
        select_with_prefix(after, "new")
        .join(select_with_prefix(before, "old"), "product_id", "left")
        .filter("new_position IS DISTINCT FROM old_position")
        .select(
            "product_id",
            "old_price",
            "new_price",
            "old_market_avg",
            "new_market_avg",
            "old_position",
            "new_position",
        )
    )


def _write_aggregates(release: Release, table: str, df: DataFrame) -> None:
    release.write(table, df)
    release.note_sources(table, [SALES.table])
