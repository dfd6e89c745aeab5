"""Tests that streaming matches batch results across arbitrary micro-batches, stops and crashes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from balcao.cli import main
from balcao.silver.layer import stage_entity
from balcao.silver.products import PRODUCTS
from balcao.sources.feeds import FeedFolder
from balcao.sources.warehouse import Release
from balcao.streaming import quotes
from balcao.streaming.ingest import ingest_job
from balcao.streaming.monitor import quality_monitor_job
from balcao.streaming.undercuts import undercut_sales_job
from tests.compare import sorted_rows
from tests.samples import (
    arrow_table,
    at,
    edge_case_rows,
    product,
    quote,
    sale,
    write_feeds,
)

SALES = {"sales": "raw_sales"}
QUOTES = {"quotes": "raw_quotes"}


def write_batch_file(directory, feed_name, rows):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(feed_name, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def publish_products(warehouse, feeds):
    with warehouse.begin() as release:
        stage_entity(release, PRODUCTS, FeedFolder(warehouse.spark, feeds).export)


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that crashes a job just before or after it publishes its first batch."""
    original_publish = Release.publish

    def run_with_crash(job, after_publishing):
        def inject_failure(release):
            if after_publishing:
                original_publish(release)
            raise InterruptedError("the application was killed")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(Release, "publish", inject_failure)
            job()

    return run_with_crash


def test_files_are_ingested_exactly_once(warehouse, tmp_path, crashing):
    def run_ingest():
        main(
            [
                "stream",
                "ingest-sales",
                "--warehouse",
                warehouse.root.uri,
                f"--sales={landing}",
            ]
        )

    landing = tmp_path / "landing"
    write_batch_file(landing, "raw_sales", [sale("S1"), sale("S1")])
    crashing(run_ingest, after_publishing=True)
    write_batch_file(
        landing, "sale_updates", [sale("S2", quantity=0, arrived_at=at("2026-02-02"))]
    )
    run_ingest()
    tables_after_recovery = warehouse.snapshot().tables
    run_ingest()

    assert warehouse.snapshot().tables == tables_after_recovery
    ingested_df = warehouse.read("bronze.sales_arrivals").select(
        "sale_id", "arrived_at"
    )
    assert sorted_rows(ingested_df) == [
        ("S1", None),
        ("S1", None),
        ("S2", at("2026-02-02")),
    ]
