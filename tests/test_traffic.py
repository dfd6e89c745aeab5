"""Tests that jobs shuffle and broadcast no more data than necessary."""

from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, spark_partition_id
from balcao.gold.measures import sales_aggregates
from balcao.gold.sales_by_time import sales_by_time
from balcao.incremental import queries as incremental
from balcao.incremental.merge import merge
from balcao.models import queries as models
from balcao.operators.dedupe import repeated_keys_by_hash, repeated_keys
from balcao.operators.itemsets import Baskets, frequent_itemsets
from balcao.operators.joins import lookup
from balcao.operators.sieve import dedupe_rare_repeats
from balcao.quality import queries as quality
from balcao.quality.checks import check_unique, quality_report
from balcao.silver.layer import SilverViews, refresh_silver
from balcao.silver.sales import SALES
from balcao.sources.feeds import FeedFolder
from balcao.sources.scratch import stash
from tests.compare import assert_tables_equal, expected, sorted_rows
from tests.samples import at, customer, product, quote, sale, write_feeds
from tests.traffic import largest_broadcast, shuffled_bytes, count_shuffled_rows

SALE_COUNT = 2000
SMALL_ROW_LIMIT = SALE_COUNT // 10


@pytest.fixture
def computed(spark, monkeypatch):
    """Capture every DataFrame that the session writes or checkpoints during a test."""
    captured_dfs = []

    def spy_on(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            if get_df(self).sparkSession is spark:
                captured_dfs.append(get_df(self))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df.select("*"))
    for method_name in ("parquet", "save"):
        spy_on(DataFrameWriter, method_name, lambda writer: writer._df)
    return captured_dfs


def test_hot_item_itemsets_are_not_broadcast_per_task(spark, configure, computed):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    df = spark.range(30_000).selectExpr(
        "id AS basket", "explode(array(0, 1 + id % 300, 1000 + id % 300)) AS item"
    )
    pairs, triples = frequent_itemsets(
        Baskets.gather(df, ["basket"], "item"), 5, max_size=3
    )
    assert set(sorted_rows(triples)) == {(0, 1 + n, 1000 + n, 100) for n in range(300)}
    assert largest_broadcast(computed) < 2 * pairs.count()


@pytest.fixture(scope="module")
def busy_feeds(tmp_path_factory):
    """Write two days of synthetic sales, some duplicated, corrected or predating their product."""
    start = at("2025-06-02")
    arrived_at = at("2025-06-09")
    sales = [
        sale(
            f"S{n}",
            sold_at=start + timedelta(minutes=n),
            customer_id=f"C{n % 50}",
            product_id=f"P{n % 200}",
        )
        for n in range(SALE_COUNT)
    ]
    products = [product(f"P{n}", category=f"K{n % 7}") for n in range(2, 200)]
    return write_feeds(
        tmp_path_factory.mktemp("busy"),
        raw_sales=[*sales, *sales[:5], sales[7] | {"sold_at": at("2025-06-03 12:00")}],
        raw_products=[*products, product("P1", created_at=at("2025-06-03"))],
        raw_customers=[customer(f"C{n}") for n in range(50)],
        raw_quotes=[quote("P3", competitor_price=90.0)],
        sale_updates=[sale("S9", quantity=4, arrived_at=arrived_at)],
        product_updates=[product("P0", arrived_at=arrived_at)],
    )


def test_sales_are_cleaned_and_flagged_without_full_shuffle(
    spark, busy_feeds, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    sales = SilverViews.of_export(spark, busy_feeds).table(SALES)
    assert count_shuffled_rows([sales], "sale_id") < SMALL_ROW_LIMIT
    assert_tables_equal(sales, expected(busy_feeds, "silver_sales"))


def test_large_load_cleans_edge_case_sales_correctly(spark, awkward_feeds, as_if_large):
    sales = SilverViews.of_export(spark, awkward_feeds).table(SALES)
    assert_tables_equal(sales, expected(awkward_feeds, "silver_sales"))


def test_date_partitioned_tables_use_zstd(spark, warehouse):
    with warehouse.begin() as release:
        release.write(
            "demo.facts", spark.sql("SELECT 1 AS id, DATE '2025-06-02' AS day"), "day"
        )
    (file,) = warehouse.read("demo.facts").inputFiles()
    assert (
        pq.read_metadata(urlparse(file).path).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_merge_shuffles_only_candidate_rows(spark, warehouse, as_if_large, computed):
    target_df = spark.range(SALE_COUNT).selectExpr(
        "id", "DATE '2025-06-02' AS day", "1 AS amount"
    )
    with warehouse.begin() as release:
        release.write("demo.facts", target_df, "day")
        merge(
            release,
            "demo.facts",
            target_df.filter("id = 7").replace(1, 5, "amount"),
            ["id"],
        )
    assert count_shuffled_rows(computed, "amount") < SMALL_ROW_LIMIT
    totals = warehouse.read("demo.facts").selectExpr("count(*)", "sum(amount)")
    assert sorted_rows(totals) == [(SALE_COUNT, SALE_COUNT + 4)]


def test_lookup_has_low_shuffle_overhead(spark, as_if_large):
    facts = spark.range(50_000).selectExpr("id + 1 AS key")
    dimension = spark.range(9).toDF("key")
    baseline_bytes = shuffled_bytes(facts.join(dimension, "key", "left"))
    assert shuffled_bytes(lookup(facts, dimension, "key")) < 1.3 * baseline_bytes


def test_ranking_shuffles_only_top_candidates_per_customer(
    spark, busy_feeds, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    recommendations = models.product_recommendations(spark, busy_feeds)
    assert (
        count_shuffled_rows([recommendations], "score")
        == len(recommendations.collect())
        == 50 * 10
    )


def test_expectation_metrics_avoid_full_sales_shuffle(spark, busy_feeds, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    metrics = quality.expectation_metrics(spark, busy_feeds)
    assert count_shuffled_rows([metrics], "sale_id") < SMALL_ROW_LIMIT
    assert_tables_equal(metrics, expected(busy_feeds, "expectation_metrics"))


def test_backfill_joins_only_sales_of_updated_products(
    spark, busy_feeds, as_if_large, computed
):
    corrections = incremental.late_product_backfill(spark, busy_feeds)
    assert count_shuffled_rows(computed, "product_registered") < SMALL_ROW_LIMIT
    assert_tables_equal(corrections, expected(busy_feeds, "late_product_backfill"))


def test_uniqueness_check_avoids_shuffling_full_keys(spark, as_if_large):
    df = spark.range(50_000).selectExpr("md5(string(id)) AS key")
    report = quality_report(lambda table: df, [check_unique("unique", "rows", ["key"])])
    assert shuffled_bytes(report) < 6 * 50_000
    assert sorted_rows(report) == [("unique", 0.0, "PASS")]

    duplicates = spark.sql(
        "SELECT explode(array(md5('7'), md5('7'), md5('8'), NULL, NULL)) AS key"
    )
    actual_df = repeated_keys_by_hash(df.union(duplicates), ["key"])
    assert_tables_equal(actual_df, repeated_keys(df.union(duplicates), ["key"]))


def test_unordered_sales_are_repartitioned_by_date(spark, busy_feeds, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    silver = SilverViews.of_export(spark, busy_feeds)
    unordered_df = stash(silver.load(SALES.name).repartition(12))
    sales = SALES.build_laid_out(unordered_df, silver.products)
    assert sales.select("sale_date", spark_partition_id()).distinct().count() == 2
    assert_tables_equal(sales, expected(busy_feeds, "silver_sales"))


def test_partitioning_preserves_edge_case_sales(spark, awkward_feeds, as_if_large):
    silver = SilverViews.of_export(spark, awkward_feeds)
    raw_df = silver.load(SALES.name)
    expected_sales = expected(awkward_feeds, "silver_sales")
    for input_df in (raw_df, raw_df.repartition(3)):
        assert_tables_equal(
            SALES.build_laid_out(input_df, silver.products), expected_sales
        )


def test_export_diff_excludes_derived_columns(spark, busy_feeds, configure, computed):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    changes = quality.refresh_change_log(spark, busy_feeds)
    assert shuffled_bytes(computed[-1]) < 50 * 2 * SALE_COUNT
    assert_tables_equal(changes, expected(busy_feeds, "refresh_change_log"))


def test_merge_change_files_use_zstd(spark, warehouse):
    target_df = spark.range(9).selectExpr("id", "1 AS amount")
    with warehouse.begin() as release:
        release.write("demo.facts", target_df)
        change = merge(release, "demo.facts", target_df.replace(1, 5, "amount"), ["id"])
    file_metadata = [
        pq.read_metadata(urlparse(file).path) for file in change.added.inputFiles()
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}


def test_distinct_customer_count_avoids_shuffling_per_customer_totals(spark):
    sales = spark.range(50_000).selectExpr(
        "DATE '2025-06-02' AS sale_date",
        "int(id div 5000) AS sale_hour",
        "'ecommerce' AS channel",
        "string(nullif(id, 7)) AS customer_id",
        "pmod(hash(id), 99) AS quantity",
        "cast(hash(-id) / 100 AS decimal(18,2)) AS revenue",
    )
    baseline_df = sales.groupBy("sale_date", "sale_hour", "channel").agg(
        *sales_aggregates(), count_distinct("customer_id").alias("unique_customers")
    )
    assert shuffled_bytes(sales_by_time(sales)) < 0.7 * shuffled_bytes(baseline_df)
    assert_tables_equal(sales_by_time(sales).select(*baseline_df.columns), baseline_df)


def test_products_are_cleaned_once_per_load(spark, busy_feeds, as_if_large, computed):
    metrics = quality.expectation_metrics(spark, busy_feeds)
    assert count_shuffled_rows([*computed, metrics], "brand") <= 2 * 200
    assert_tables_equal(metrics, expected(busy_feeds, "expectation_metrics"))


def test_duplicate_detection_shuffles_four_bytes_per_key(spark, as_if_large, computed):
    df = spark.range(50_000).selectExpr(
        "md5(string(id % 49900)) AS key", "id AS version"
    )
    latest_df = dedupe_rare_repeats(df, ["key"], ["version"])
    assert sum(map(shuffled_bytes, computed)) < 5 * 50_000
    assert_tables_equal(latest_df, df.filter("version >= 100"))


def test_unpartitioned_tables_use_zstd(spark, warehouse):
    with warehouse.begin() as release:
        release.write("demo.facts", spark.sql("SELECT 1 AS id"))
    (file,) = warehouse.read("demo.facts").inputFiles()
    assert (
        pq.read_metadata(urlparse(file).path).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_large_load_uses_concurrent_partition_writers(
    spark, warehouse, as_if_large, monkeypatch, tmp_path
):
    # Synthetic sales that cycle through more date partitions than a task has open writers.
    start = at("2025-06-02")
    sales = [sale(f"S{n}", sold_at=start + timedelta(days=n % 20)) for n in range(200)]
    feeds = write_feeds(tmp_path, raw_sales=sales)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    writer_limits = []

    def save_spy(writer, *args, **kwargs):
        if "partitionBy" in kwargs:
            writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    assert refresh_silver(warehouse, FeedFolder(spark, feeds).export).published
    assert writer_limits == [16]
    assert spark.conf.get(conf_key, None) is None
    assert_tables_equal(
        warehouse.read(SALES.table).select(*SALES.columns),
        expected(feeds, "silver_sales"),
    )
