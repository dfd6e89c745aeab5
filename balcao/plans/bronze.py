"""The bronze layer: raw feeds, stored exactly as delivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from balcao.operators.joins import union_all
from balcao.session import map_concurrently
from balcao.sources.feeds import FEEDS, Load, conform
from balcao.sources.warehouse import Snapshot, Warehouse


def bronze_table(feed: str) -> str:
    """Return the bronze table name for a feed."""
    return f"bronze.{feed}"


def ingest_bronze(warehouse: Warehouse, load: Load) -> None:
    """Ingest the four feeds unchanged, atomically replacing the previous load."""
    with warehouse.begin() as release:
        map_concurrently(
            warehouse.spark,
            lambda feed: release.write(bronze_table(feed), load(feed)),
            FEEDS,
        )


def bronze_load(snapshot: Snapshot) -> Load:
    """Return a loader that reads the bronze tables as input for a silver refresh."""
    return lambda feed: conform(snapshot.read(bronze_table(feed)), FEEDS[feed].columns)


def profile_bronze(snapshot: Snapshot) -> DataFrame:
    """Return the position, row count and null count of every bronze column."""
    return union_all(
        _profile(snapshot.read(bronze_table(feed))).select(
            lit(feed).alias("table_name"), "*"
        )
        for feed in FEEDS
    )


def _profile(df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(df[name].isNull()).alias("null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
