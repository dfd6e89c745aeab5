"""Tests that incremental updates are idempotent, independent of batching and minimize rewrites."""

import pytest
from pyspark.sql import functions as F
from balcao.gold.sales_by_product import aggregate_product_sales
from balcao.incremental.merge import Change
from balcao.incremental.products import (
    to_product_sales,
    product_ledger,
    update_product_aggregates,
)
from balcao.incremental.upsert import upsert
from balcao.silver.layer import ENTITIES, stage_entity
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.feeds import FeedFolder
from tests.compare import assert_tables_equal, expected, sorted_rows
from tests.samples import at, make_feed_df, product, sale, valid_feed_rows, write_feeds

ARRIVAL = at("2026-02-02 03:00")


def updates_for_day(updates_df, day):
    return updates_df.filter(F.day("arrived_at") == day)


def changed_dates(before, after):
    return {
        folder.rpartition("=")[2] for folder in set(before.folders) ^ set(after.folders)
    }


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_upsert_handles_replayed_and_out_of_order_batches(
    spark, warehouse, awkward_feeds, entity
):
    feeds = FeedFolder(spark, awkward_feeds)
    with warehouse.begin() as txn:
        for required_entity in dict.fromkeys((PRODUCTS, entity)):
            stage_entity(txn, required_entity, feeds.export)
    for day in (2, 4, 3, 2):
        with warehouse.begin() as txn:
            upsert(txn, entity, updates_for_day(feeds.updates(entity.name), day))
    assert_tables_equal(
        warehouse.read(entity.table), expected(awkward_feeds, f"upsert_{entity.name}")
    )


def test_product_aggregates_retract_removed_sales(spark):
    def clean_sales(rows):
        return SALES.each_row(make_feed_df(spark, "raw_sales", rows))

    unchanged = [
        sale("S1", product_id="blank", quantity=None),
        sale("S2", product_id="bulk", quantity=2**62, unit_price=None),
    ]
    removed = [
        sale("S3", product_id="blank"),
        sale("S4", product_id="bulk", quantity=2**62),
        sale("S5", product_id="gone"),
    ]
    added = [sale("S5", product_id=None, quantity=3), sale("S6", product_id=None)]
    change = Change(clean_sales(removed), clean_sales(added))
    aggregates_df = update_product_aggregates(
        product_ledger(clean_sales(unchanged + removed)), change
    )
    assert sorted_rows(to_product_sales(aggregates_df)) == [
        ("blank", 1, None, None, None),
        ("bulk", 1, 2**62, None, None),
        (None, 2, 4, 400, 200),
    ]
    assert_tables_equal(
        to_product_sales(aggregates_df),
        aggregate_product_sales(clean_sales(unchanged + added)),
    )
