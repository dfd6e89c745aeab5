"""Tests that physical plans are suitable for large, skewed datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when, xxhash64

from balcao.gold import queries as gold
from balcao.operators.dedupe import dedupe_by_key
from balcao.operators.joins import lookup, matching, not_matching, annotate_hot_keys
from balcao.queries import all_queries
from balcao.reports import commercial
from balcao.silver.layer import SilverViews
from tests.compare import assert_tables_equal


def final_plan(df: DataFrame, capsys) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def hot_facts(spark, configure):
    """Return facts with a third of the rows on one key, scaling size thresholds down to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 120_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize("join", [lookup, matching])
def test_skew_join_applies_between_operations_on_same_key(
    spark, hot_facts, capsys, join
):
    versions = spark.range(3000).selectExpr(
        "nullif(id % 1000, 999) AS key", "id AS version"
    )
    dimension = dedupe_by_key(versions, ["key"], ["version"])
    totals = join(hot_facts, dimension, ["key"]).groupBy("key").max()
    assert "skew=true" in final_plan(totals, capsys)


@pytest.mark.parametrize("join", [lookup, matching, not_matching])
@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 0)"])
def test_annotated_hot_key_is_salted_without_aqe(
    spark, hot_facts, configure, as_if_large, join, hot_key
):
    configure({"spark.sql.adaptive.enabled": "false"})
    facts = hot_facts.withColumn("key", expr(hot_key))
    dimension = spark.range(900).selectExpr("id AS key", "-id AS label")
    salted_df = join(annotate_hot_keys(facts, ["key"]), dimension, ["key"])
    assert_tables_equal(salted_df, join(facts, dimension, ["key"]))
    max_task_rows = (
        salted_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_task_rows < 120_000 / 6


def test_composite_hot_key_is_salted_with_salt_by(spark, hot_facts, as_if_large):
    facts = hot_facts.withColumn("day", lit(1)).coalesce(1)
    dimension = spark.range(900).selectExpr("id AS key", "1 AS day")
    salted_df = lookup(
        annotate_hot_keys(facts, ["key"]), dimension, ["key", "day"], salt_by="payload"
    )
    task_rows = [
        count for _, count in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(task_rows) == 120_000
    assert max(task_rows) < 120_000 / 6


def test_hot_key_metadata_is_not_persisted(hot_facts, warehouse):
    annotated_df = annotate_hot_keys(hot_facts, ["key"])
    with warehouse.begin() as release:
        release.write("demo.facts", annotated_df)
    assert annotated_df.schema["key"].metadata
    assert not warehouse.read("demo.facts").schema["key"].metadata


def test_partial_deduplication_runs_before_shuffle(
    spark, small_feeds, as_if_large, capsys
):
    plan = final_plan(SilverViews.of_export(spark, small_feeds).sales, capsys)
    assert "row_number(), 1, Partial" in plan


def test_report_filters_are_pushed_down_to_file_scan(
    spark, tidy_feeds, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    online_sales = commercial.Selection(["ecommerce"]).apply(
        gold.sales_by_time(spark, tidy_feeds)
    )
    plan = final_plan(commercial.revenue_by_hour(online_sales), capsys)
    assert "EqualTo(channel,ecommerce)" in plan
    assert (
        "ReadSchema: struct<sale_hour:int,channel:string,revenue:decimal(18,2)>" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_products",
        "customer_kpis",
        "most_overpriced",
        "orphan_references",
        "sales_cube",
        "revenue_trend",
        "product_pairs",
        "approx_category_overlap",
    ],
)
def test_queries_avoid_python_workers_and_cross_joins(spark, small_feeds, capsys, name):
    plan = final_plan(all_queries()[name](spark, small_feeds), capsys)
    for operator in (
        "Python",
        "InPandas",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert operator not in plan
