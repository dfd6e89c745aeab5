"""Incremental jobs on a feed folder: publish tables from the export, then apply the updates."""

from pyspark.sql import DataFrame, SparkSession

from balcao.gold.customer_segments import CUSTOMER_SEGMENTS
from balcao.gold.price_competitiveness import compute_market_positions
from balcao.gold.sales_by_time import SALES_BY_TIME
from balcao.incremental import gold
from balcao.incremental.backfill import backfill_sale_flags
from balcao.incremental.merge import Change
from balcao.incremental.upsert import build_updated_view, upsert
from balcao.session import map_concurrently
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.customers import CUSTOMERS
from balcao.silver.entity import Entity
from balcao.silver.layer import SilverViews, stage_entity
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.feeds import FeedFolder
from balcao.sources.warehouse import Release, Warehouse


def upsert_sales(spark: SparkSession, location: str) -> DataFrame:
    """Upsert new, late-arriving and corrected sales, and return the sales table."""
    return _upsert_and_read(FeedFolder(spark, location), SALES, PRODUCTS)


def upsert_products(spark: SparkSession, location: str) -> DataFrame:
    """Upsert new and changed products, and return the product table."""
    return _upsert_and_read(FeedFolder(spark, location), PRODUCTS)


def upsert_customers(spark: SparkSession, location: str) -> DataFrame:
    """Upsert new accounts and location or name changes, and return the customer table."""
    return _upsert_and_read(FeedFolder(spark, location), CUSTOMERS)


def upsert_competitor_prices(spark: SparkSession, location: str) -> DataFrame:
    """Upsert quotes and return the table. A late-arriving quote never overwrites a newer one."""
    return _upsert_and_read(FeedFolder(spark, location), QUOTES, PRODUCTS)


def late_product_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Apply the product updates, backfill the sale flags and return the corrections."""
    feeds = FeedFolder(spark, location)
    with _build_scratch_warehouse(feeds, PRODUCTS, SALES).begin() as release:
        return backfill_sale_flags(release, _apply_updates(release, feeds, PRODUCTS))


def incremental_sales_by_time(spark: SparkSession, location: str) -> DataFrame:
    """Apply the sales updates and return `sales_by_time`, recomputing only the affected dates."""
    feeds = FeedFolder(spark, location)
    warehouse = _build_scratch_warehouse(feeds, PRODUCTS, SALES)
    with warehouse.begin() as release:
        SALES_BY_TIME.rebuild(release)
    with warehouse.begin() as release:
        gold.update_sales_by_time(release, _apply_updates(release, feeds, SALES))
    return warehouse.read(SALES_BY_TIME.table)


def incremental_customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Apply the sales and customer updates, and return each customer's segment and movement."""
    feeds = FeedFolder(spark, location)
    warehouse = _build_scratch_warehouse(feeds, PRODUCTS, CUSTOMERS, SALES)
    with warehouse.begin() as release:
        CUSTOMER_SEGMENTS.rebuild(release)
        gold.initialize_customer_aggregates(release)
    with warehouse.begin() as release:
        changes = map_concurrently(
            spark, lambda e: _apply_updates(release, feeds, e), (CUSTOMERS, SALES)
        )
        return gold.update_customer_segments(release, changes[SALES])


def price_position_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the products whose market position changes after the product and quote updates."""
    feeds = FeedFolder(spark, location)
    silver = SilverViews(feeds.export)
    products = build_updated_view(
        PRODUCTS, silver.products, feeds.updates(PRODUCTS.name)
    )
    quotes = build_updated_view(QUOTES, silver.quotes, feeds.updates(QUOTES.name))
    return gold.detect_position_changes(
        compute_market_positions(silver.products, silver.quotes),
        compute_market_positions(products, quotes),
    )


def _build_scratch_warehouse(feeds: FeedFolder, *entities: Entity) -> Warehouse:
    """Load the given silver tables from the export into a scratch warehouse, as a refresh would."""
    warehouse = Warehouse.scratch(feeds.spark)
    with warehouse.begin() as release:
        for entity in entities:
            stage_entity(release, entity, feeds.export)
    return warehouse


def _apply_updates(release: Release, feeds: FeedFolder, entity: Entity) -> Change:
    return upsert(release, entity, feeds.updates(entity.name))


def _upsert_and_read(
    feeds: FeedFolder, entity: Entity, *lookup_entities: Entity
) -> DataFrame:
    warehouse = _build_scratch_warehouse(feeds, *lookup_entities, entity)
    with warehouse.begin() as release:
        _apply_updates(release, feeds, entity)
    return warehouse.read(entity.table)
