"""Partitioning by date without shuffling rows that are already clustered by date.

Clustering is measured from row counts, so an unordered input is almost fully shuffled. Rows are
tagged with their source file at scan time, and any step that shuffles them should drop that column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    input_file_name,
    isnotnull,
    spark_partition_id,
    xxhash64,
)

from balcao.operators.sizes import is_plain_scan, is_broadcastable
from balcao.sources.scratch import stash

# A task writes its own file for a date if it read at least _MIN_ROWS_PER_FILE of that date's rows,
# or at least 1 / _FILES_PER_DATE of them.
_MIN_ROWS_PER_FILE = 50_000
_FILES_PER_DATE = 4

_SOURCE_FILE_COLUMN = "_source_file"


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a hash of each row's source file if `df` is a plain file scan too large to broadcast."""
    if is_broadcastable(df) or not is_plain_scan(df):
        return df
    return df.withColumn(_SOURCE_FILE_COLUMN, xxhash64(input_file_name()))


def drop_source_file(df: DataFrame) -> DataFrame:
    """Drop the source file column from rows that are about to be shuffled."""
    return df.drop(_SOURCE_FILE_COLUMN)


def repartition_by_date(
    df: DataFrame, date_column: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition so that each date is written to few files, splitting large dates across tasks.

    `source_df` is the input that `df` derives from, including its date column and the column added
    by `with_source_file`.
    """
    if source_df is None or _SOURCE_FILE_COLUMN not in df.columns:
        return drop_source_file(df).hint("rebalance", date_column)
    # Safe to broadcast: one row per large (file, date) group, bounded by the output file count.
    large_groups = broadcast(
        stash(_large_file_date_groups(source_df, date_column)).toDF(
            "_kept_file", "_kept_date"
        )
    )
    join_condition = (col(_SOURCE_FILE_COLUMN) == col("_kept_file")) & (
        col(date_column) == col("_kept_date")
    )
    clustered = df.filter(isnotnull(_SOURCE_FILE_COLUMN)).join(
        large_groups, join_condition, "left_semi"
    )
    unclustered = df.join(large_groups, join_condition, "left_anti")
    return drop_source_file(clustered).unionByName(
        repartition_by_date(unclustered, date_column)
    )


def _large_file_date_groups(source_df: DataFrame, date_column: str) -> DataFrame:
    group_stats = (
        source_df.select(
            _SOURCE_FILE_COLUMN, date_column, spark_partition_id().alias("_task")
        )
        .groupBy(_SOURCE_FILE_COLUMN, date_column)
        .agg(count("*").alias("_rows"), count_distinct("_task").alias("_tasks"))
        .withColumn(
            "_share",
            F.sum("_rows").over(Window.partitionBy(date_column)) / _FILES_PER_DATE,
        )
    )
    large_groups = group_stats.filter(
        f"_rows / _tasks >= least(_share, {_MIN_ROWS_PER_FILE})"
    )
    return large_groups.select(_SOURCE_FILE_COLUMN, date_column)
