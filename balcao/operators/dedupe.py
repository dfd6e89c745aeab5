"""Deduplication and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from balcao.operators.sizes import is_broadcastable

# With this many distinct keys per bucket, about 1 in 500 buckets has a 32-bit hash collision.
_KEYS_PER_BUCKET = 4096
_MAX_BUCKETS = 1 << 20


def dedupe_by_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the `precedence` columns descending with nulls last.

    Null is treated as a regular key. Spark keeps only each task's top row per key before the
    shuffle, so a reducer receives at most one row per task even for a heavily duplicated key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, precedence))
    ranked = rows.withColumn("_version", row_number().over(window))
    return ranked.filter("_version = 1").drop("_version")


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count`."""
    return (
        rows.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def repeated_keys_by_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `repeated_keys`, but optimized for a stored table whose keys should be unique.

    Keys are hashed into buckets, shuffling four bytes per key. A bucket with as many distinct
    hashes as rows has no duplicates. Keys in the remaining buckets are compared exactly.
    """
    if is_broadcastable(rows):
        return repeated_keys(rows, keys)
    num_buckets = min(rows.count() // _KEYS_PER_BUCKET + 1, _MAX_BUCKETS)
    bucketed = rows.select(
        *keys, pmod(xxhash64(*keys), lit(num_buckets)).alias("_bucket")
    )
    collision_count = count("*") - size(collect_set(F.hash(*keys)))
    candidate_buckets = (
        bucketed.groupBy("_bucket")
        .agg(collision_count.alias("_surplus"))
        .filter("_surplus > 0")
    )
    return repeated_keys(
        bucketed.join(broadcast(candidate_buckets), "_bucket", "left_semi"), keys
    )


def key_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count` and `version_count` (distinct rows)."""
    versions = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )
