"""Daily incremental job that applies updates from the four feeds to silver and gold."""

from datetime import datetime

from balcao.gold.customer_segments import CUSTOMER_SEGMENTS
from balcao.gold.layer import GOLD_TABLES
from balcao.gold.sales_by_time import SALES_BY_TIME
from balcao.gold.sales_detail import SALES_DETAIL
from balcao.incremental.backfill import backfill_quote_flags, backfill_sale_flags
from balcao.incremental.gold import (
    update_customer_segments,
    update_product_tables,
    update_sales_by_time,
    update_sales_detail,
)
from balcao.incremental.merge import Change
from balcao.incremental.price_history import (
    PRICE_HISTORY,
    extend_price_history,
    reconcile_price_history,
    start_price_history,
)
from balcao.incremental.upsert import upsert
from balcao.plans.progress import Progress
from balcao.plans.result import JobResult
from balcao.quality.quarantine import quarantine_table
from balcao.session import map_concurrently, run_concurrently
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.customers import CUSTOMERS
from balcao.silver.entity import Entity
from balcao.silver.layer import ENTITIES
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.feeds import Load
from balcao.sources.warehouse import Release, Warehouse

_TABLES = (
    *map(quarantine_table, ENTITIES),
    *(entity.table for entity in ENTITIES),
    PRICE_HISTORY,
    *(gold.table for gold in GOLD_TABLES),
)


def daily_update(
    warehouse: Warehouse, load_updates: Load, refreshed_at: datetime | None = None
) -> JobResult:
    """Merge updates into silver and gold of a refreshed warehouse, then audit and refresh reports.

    Invalid rows are quarantined instead of failing the job. All tables are published atomically,
    and rerunning with the same updates is idempotent. A gold table that is missing, or stale
    after a silver-only refresh, is rebuilt instead of updated incrementally.
    """
    with warehouse.begin() as release:
        _update_gold(release, _update_silver(release, load_updates))
    progress = Progress(warehouse, _TABLES)
    progress.record(_TABLES)
    progress.audit_then_report(refreshed_at)
    return progress.result()


def _update_silver(release: Release, load_updates: Load) -> dict[Entity, Change]:
    def upsert_entity(entity: Entity) -> Change:
        return upsert(release, entity, load_updates(entity.name))

    def update_price_history() -> None:
        extend_price_history(release, load_updates(PRODUCTS.name))
        # A batch replayed after a refresh sets a price even though it is not the latest to arrive.
        reconcile_price_history(release)

    if PRICE_HISTORY not in release.tables:
        start_price_history(release, release.read(PRODUCTS.table))
    changes = {PRODUCTS: upsert_entity(PRODUCTS)}
    changes |= map_concurrently(
        release.spark, upsert_entity, (CUSTOMERS, SALES, QUOTES)
    )
    run_concurrently(
        release.spark,
        update_price_history,
        lambda: backfill_sale_flags(release, changes[PRODUCTS]),
        lambda: backfill_quote_flags(release),
    )
    return changes


def _update_gold(release: Release, changes: dict[Entity, Change]) -> None:
    base_snapshot = release.base
    sales_change = changes[SALES]

    def refresh_sales_by_time() -> None:
        if base_snapshot.is_current(SALES_BY_TIME.table):
            update_sales_by_time(release, sales_change)
        else:
            SALES_BY_TIME.rebuild(release)

    def refresh_segments_and_detail() -> None:
        update_customer_segments(release, sales_change)
        if base_snapshot.is_current(SALES_DETAIL.table):
            old_segments = base_snapshot.read(CUSTOMER_SEGMENTS.table)
            update_sales_detail(release, sales_change, changes[PRODUCTS], old_segments)
        else:
            SALES_DETAIL.rebuild(release)

    run_concurrently(
        release.spark,
        refresh_sales_by_time,
        refresh_segments_and_detail,
        lambda: update_product_tables(release, sales_change),
    )
    for gold in GOLD_TABLES:
        release.note_sources(gold.table, gold.inputs)
