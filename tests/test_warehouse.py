"""Tests that table updates are atomic and scratch data is written to shared storage."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from balcao.session import literal_table
from balcao.sources import scratch
from balcao.sources.partitions import Dates
from balcao.sources.warehouse import MissingTableError, Warehouse
from tests.compare import sorted_rows

MAY, JUNE, JULY = (date(2025, month, 15) for month in (5, 6, 7))


def days(spark, *rows):
    return literal_table(spark, rows, "day date, amount int")


def test_publish_is_atomic_and_isolates_existing_readers(spark, warehouse):
    with warehouse.begin() as release:
        release.write("a.one", spark.range(1))
    before_df = warehouse.read("a.one")

    with warehouse.begin() as release:
        release.write("a.one", spark.range(2))
        release.write("a.two", spark.range(3))
        assert release.read("a.one").count() == 2
        assert warehouse.read("a.one").count() == 1
        with pytest.raises(MissingTableError):
            warehouse.read("a.two")

    reopened = Warehouse(spark, warehouse.root.uri)
    assert [reopened.read(name).count() for name in ("a.one", "a.two")] == [2, 3]
    assert before_df.count() == 1


def test_failed_write_leaves_tables_unchanged(spark, warehouse):
    with warehouse.begin() as release:
        release.write("a.one", spark.range(1))
    failing_df = spark.range(100).filter(assert_true(col("id") < 90).isNull())
    with pytest.raises((PySparkException, Py4JJavaError)), warehouse.begin() as release:
        release.write("a.two", spark.range(3))
        release.write("a.one", failing_df)
    assert list(warehouse.snapshot().tables) == ["a.one"]
    assert warehouse.read("a.one").count() == 1


def test_replace_dates_preserves_other_partitions(spark, warehouse):
    with warehouse.begin() as release:
        release.write("a.t", days(spark, (MAY, 1), (JUNE, 2), (None, 3)), "day")
        release.write("a.t.nested", spark.range(1))
    before_df = warehouse.read("a.t")

    with warehouse.begin() as release:
        affected_dates = Dates.of(days(spark, (JUNE, 0), (None, 0)), "day")
        release.replace_dates("a.t", days(spark, (None, 4), (JULY, 5)), affected_dates)

    after_df = warehouse.read("a.t")
    assert set(sorted_rows(after_df)) == {(MAY, 1), (None, 4), (JULY, 5)}
    assert sorted_rows(affected_dates.select(after_df)) == [(None, 4)]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert f"day={MAY}" in unchanged_file
    assert set(sorted_rows(before_df)) == {(MAY, 1), (JUNE, 2), (None, 3)}


def test_append_rejects_mismatched_partitioning(spark, warehouse):
    with warehouse.begin() as release:
        release.write("a.t", days(spark, (MAY, 1)), "day")
        with pytest.raises(ValueError, match="partitioned by"):
            release.append("a.t", days(spark, (MAY, 2)))


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, warehouse):
    first = warehouse.begin()
    second = warehouse.begin()
    for release, name in ((first, "a.one"), (second, "a.two")):
        release.write(name, spark.range(1))
    first.publish()
    second.publish()
    assert warehouse.snapshot().tables == first.tables | second.tables


def test_latest_snapshot_pointer_is_found_across_directories(spark, warehouse):
    warehouse.root.create_text("_published/000/000/999", "{}")
    # Simulate a job that crashed while publishing and left the next directory empty.
    Path(warehouse.root.uri_of("_published/000/001")).mkdir()
    for name in ("a.one", "a.two"):
        with warehouse.begin() as release:
            release.write(name, spark.range(1))
    assert warehouse.root.last_file("_published") == "_published/000/001/001"
    assert list(warehouse.snapshot().tables) == ["a.one", "a.two"]


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = Mock(conf={scratch.CHECKPOINT_SETTING: "hdfs://shared/scratch"})
    assert scratch.new_scratch_dir(session, "trial").startswith(
        "hdfs://shared/scratch/trial-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(session)


def test_snapshots_reuse_cached_file_listing_until_table_changes(spark, warehouse):
    with warehouse.begin() as release:
        release.write("layer.numbers", spark.range(2))
    snapshot = warehouse.snapshot()
    assert snapshot.read("layer.numbers") is release.read("layer.numbers")

    with warehouse.begin() as release:
        release.append("layer.numbers", spark.range(3))
    assert (
        snapshot.read("layer.numbers").count(),
        warehouse.read("layer.numbers").count(),
    ) == (2, 5)
