"""End-to-end tests for job success and failure paths, run through the CLI where available."""

import json
import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from balcao.cli import main
from balcao.reports import queries as reports
from balcao.sources.feeds import FeedFolder
from tests.compare import assert_tables_equal, expected, sorted_rows
from tests.samples import (
    at,
    customer,
    product,
    quote,
    sale,
    valid_feed_rows,
    write_feeds,
)


def run(command, warehouse, *args):
    main([command, "--warehouse", warehouse.root.uri, *args])


def write_valid_feeds_with(folder, **extra_rows):
    feed_rows = {
        name: rows + extra_rows.get(name, [])
        for name, rows in valid_feed_rows().items()
    }
    return write_feeds(folder / "feeds", **feed_rows)


def tables_in(warehouse, *layers):
    tables = warehouse.snapshot().tables
    return {name: table for name, table in tables.items() if name.startswith(layers)}


def test_bronze_stores_latest_load_unchanged(
    spark, warehouse, tidy_feeds, awkward_feeds
):
    for feeds in (tidy_feeds, awkward_feeds):
        run("ingest", warehouse, "--feeds", feeds)
    source_df = FeedFolder(spark, awkward_feeds).as_delivered("competitor_prices")
    assert_tables_equal(warehouse.read("bronze.competitor_prices"), source_df)


@pytest.mark.parametrize("through_bronze", [True, False])
def test_feeds_support_aliases_and_narrower_types(
    spark, warehouse, tidy_feeds, tmp_path, through_bronze
):
    feeds = write_feeds(tmp_path / "feeds", **(valid_feed_rows() | {"raw_sales": []}))
    sales_df = FeedFolder(spark, tidy_feeds).export("sales")
    renamed_df = sales_df.selectExpr("int(quantity) AS unidades", "* EXCEPT (quantity)")
    renamed_df.write.parquet(f"{feeds}/pedidos.parquet")
    aliases_path = tmp_path / "names.json"
    aliases_path.write_text(
        json.dumps({"raw_sales": "pedidos", "quantity": "unidades"})
    )

    if through_bronze:
        run("ingest", warehouse, "--feeds", feeds, f"--aliases={aliases_path}")
        run("refresh-silver", warehouse)
    else:
        run(
            "refresh-silver",
            warehouse,
            "--from-feeds",
            feeds,
            f"--aliases={aliases_path}",
        )
    never_updated_df = (
        warehouse.read("silver.sales").filter("updated_at IS NULL").drop("updated_at")
    )
    assert_tables_equal(never_updated_df, expected(tidy_feeds, "silver_sales"))


def test_full_refresh_stops_at_first_failed_stage(
    spark, warehouse, tidy_feeds, tmp_path
):
    run("refresh", warehouse, "--feeds", tidy_feeds, "--at", "2026-02-01T03:00-03:00")
    report_df = warehouse.read("reports.commercial.top_products")
    assert_tables_equal(
        report_df.drop("refreshed_at"), reports.top_products(spark, tidy_feeds)
    )
    assert set(sorted_rows(report_df.select("refreshed_at"))) == {
        (at("2026-02-01 06:00"),)
    }
    published_tables = tables_in(warehouse, "silver", "gold")
    report_tables = tables_in(warehouse, "reports")

    invalid_feeds = write_valid_feeds_with(tmp_path, raw_sales=[sale("S9", quantity=0)])
    with pytest.raises(SystemExit, match="silver.sales breaks quantidade_positiva"):
        run("refresh", warehouse, "--feeds", invalid_feeds)
    assert tables_in(warehouse, "silver", "gold") == published_tables
    violations_df = warehouse.read("quality.rule_violations").filter("violations > 0")
    assert sorted_rows(violations_df) == [
        ("sales", "quantidade_positiva", "fail", 4, 1)
    ]

    orphan_sale_feeds = write_valid_feeds_with(
        tmp_path, raw_sales=[sale("S9", customer_id="stranger")]
    )
    with pytest.raises(
        SystemExit, match="customer_segments_revenue, sales_detail_complete"
    ):
        run("refresh", warehouse, "--feeds", orphan_sale_feeds)
    assert warehouse.read("gold.sales_detail").count() == 4
    assert tables_in(warehouse, "reports") == report_tables

    run("audit", warehouse, "--silver-only")
    with pytest.raises(SystemExit, match="sales_detail_complete"):
        run("audit", warehouse)


def test_silver_job_exits_with_error_on_audit_failure(warehouse, tmp_path, capsys):
    feeds = write_valid_feeds_with(
        tmp_path, raw_sales=[sale("S9", product_id="unlisted")]
    )
    run("ingest", warehouse, "--feeds", feeds)
    with pytest.raises(SystemExit, match="sales_unregistered_rate"):
        run("refresh-silver", warehouse)
    assert "AUDIT_FAILED" in capsys.readouterr().out


def test_strict_mode_publishes_nothing_on_invalid_timestamp(warehouse, tmp_path):
    feeds = write_valid_feeds_with(
        tmp_path, raw_quotes=[quote(collected_at="13/12/2025")]
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Unreadable time: '13/12/2025'"
    ):
        run("refresh-silver", warehouse, "--from-feeds", feeds, "--strict-times")
    assert not warehouse.snapshot().tables


def test_update_refreshes_all_three_reports(spark, warehouse, tmp_path, capsys):
    arrival = {"arrived_at": at("2026-02-02 03:00")}
    updates = {
        "customer_updates": [customer("C4", **arrival)],
        "sale_updates": [
            sale("S4", customer_id="C4", **arrival),
            sale("S5", quantity=0, **arrival),
        ],
    }
    feeds = write_feeds(tmp_path / "feeds", **valid_feed_rows(), **updates)
    run("refresh", warehouse, "--feeds", feeds)
    capsys.readouterr()
    run("update", warehouse, "--feeds", feeds)

    assert (
        re.findall(r"\|report *\|\w+ *\|(\w+)", capsys.readouterr().out) == ["DONE"] * 3
    )
    kpis_df = warehouse.read("reports.commercial.sales_kpis").drop("refreshed_at")
    assert sorted_rows(kpis_df) == [(23400, 4, 3, 1)]
    for view in ("silver.sales", "gold.sales_by_time"):
        assert spark.sql(f"SELECT sum(revenue) FROM {view}").first()[0] == 23400

    filter_args = ("--channel=ecommerce", "--from=2025-05-05", "--to=2025-06-01")
    run("commercial", warehouse, *filter_args, f"--output={tmp_path / 'charts'}")
    assert sorted_rows(spark.read.parquet(str(tmp_path / "charts"))) == [
        ("channel", "ecommerce", 200),
        ("date", "2025-05-05", 200),
        ("hour", "10", 200),
        ("weekday", "Segunda", 200),
    ]


def test_change_log_records_inserts_updates_and_deletes(
    warehouse, tidy_feeds, tmp_path
):
    rows = valid_feed_rows()
    rows["raw_products"][0] = product("P1", current_price=600.0)
    rows["raw_sales"][:2] = [
        sale("S2", sold_at=at("2025-05-05 10:00"), quantity=3),
        sale(None),
    ]
    rows["raw_quotes"].append(quote("P2", competitor=None))
    rows["raw_customers"] *= 2
    new_feeds = write_feeds(tmp_path / "new", **rows)
    for _ in range(2):
        run("changes", warehouse, "--old", tidy_feeds, "--feeds", new_feeds)
    assert sorted_rows(warehouse.read("quality.refresh_changes")) == [
        ("competitor_prices", "P1", "Loja A", "UPDATED", "suspect_price", None),
        ("competitor_prices", "P2", None, "INSERTED", None, None),
        ("products", "P1", None, "UPDATED", "current_price,price_band", None),
        ("sales", "S1", None, "DELETED", None, -100),
        ("sales", "S2", None, "UPDATED", "quantity,revenue", 100),
        ("sales", None, None, "INSERTED", None, 100),
    ]


def test_query_command_writes_parquet_output(spark, tidy_feeds, tmp_path):
    main(
        [
            "query",
            "sales_kpis",
            "--feeds",
            tidy_feeds,
            "--output",
            str(tmp_path / "kpis"),
        ]
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "kpis"))) == [(23300, 3, 2, 1)]
