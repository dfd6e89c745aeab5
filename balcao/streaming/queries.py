"""Run each streaming job on the available feed data in a scratch warehouse and return its table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from balcao.session import run_concurrently
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.layer import stage_entity
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.feeds import FEEDS, FeedFolder
from balcao.sources.scratch import new_scratch_dir
from balcao.sources.warehouse import Warehouse
from balcao.streaming import ingest, monitor, quotes, undercuts
from balcao.streaming.job import StreamJob


def _warehouse_with_products(feeds: FeedFolder) -> Warehouse:
    """Create a scratch warehouse seeded with silver products from the export, for lookups."""
    warehouse = Warehouse.scratch(feeds.spark)
    with warehouse.begin() as release:
        stage_entity(release, PRODUCTS, feeds.export)
    return warehouse
