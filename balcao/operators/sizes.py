"""Size checks based on the session's broadcast join threshold."""

import re

from pyspark.sql import DataFrame, SparkSession

# Approximate size of a row with one or two ids and a numeric value.
_NARROW_ROW_BYTES = 40

_SCAN_PLAN_NODES = {"LogicalRelation", "Project", "Filter", "Union"}


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the plan's size estimate is within the broadcast threshold. Reads no data."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _broadcast_threshold(df.sparkSession)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is a file scan with only deterministic row-wise steps. Reads no data."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return all(
        node.nodeName() in _SCAN_PLAN_NODES and node.deterministic() for node in nodes
    )


def is_broadcastable_count(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` narrow rows fit within the broadcast threshold."""
    return row_count * _NARROW_ROW_BYTES <= _broadcast_threshold(spark)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
