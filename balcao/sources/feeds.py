"""Schemas and readers for the four Parquet feeds: full exports and daily incremental loads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Takes a feed name and returns its raw rows, regardless of where they are stored.
Load = Callable[[str], DataFrame]

ARRIVED_AT = "arrived_at"


@dataclass(frozen=True)
class Feed:
    """The file names and DDL schema of a feed."""

    export_name: str
    updates_name: str
    columns: str

    @property
    def update_columns(self) -> str:
        """The DDL schema for updates: a full row plus the arrival timestamp of its load."""
        return f"{self.columns}, {ARRIVED_AT} timestamp_ntz"


FEEDS = {
    "products": Feed(
        "raw_products",
        "product_updates",
        "product_id string, product_name string, category string, brand string, "
        "current_price double, created_at timestamp_ntz",
    ),
    "customers": Feed(
        "raw_customers",
        "customer_updates",
        "customer_id string, customer_name string, state string, country string, "
        "registered_at timestamp_ntz",
    ),
    "sales": Feed(
        "raw_sales",
        "sale_updates",
        "sale_id string, sold_at timestamp_ntz, customer_id string, product_id string, "
        "channel string, quantity bigint, unit_price double",
    ),
    "competitor_prices": Feed(
        "raw_quotes",
        "quote_updates",
        "product_id string, competitor string, competitor_price double, collected_at string",
    ),
}

CATALOG_COLUMNS = (
    "table_schema string, table_name string, column_name string, comment string"
)


def read_source(
    spark: SparkSession, uri: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read Parquet files from any file system, inferring the schema if none is given."""
    reader = spark.read.schema(schema_ddl) if schema_ddl else spark.read
    return reader.parquet(uri)


def conform(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select and cast columns to match the schema, raising if they are incompatible."""
    schema = StructType.fromDDL(schema_ddl)
    return df.select(*schema.names).to(schema)


@dataclass(frozen=True)
class FeedFolder:
    """A directory or bucket that stores each feed as a `<name>.parquet` file or directory.

    `aliases` maps canonical file and column names to the supplier's names where they differ.
    """

    spark: SparkSession
    location: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def as_delivered(self, feed: str) -> DataFrame:
        """Read the full export without enforcing a schema."""
        return self._read(FEEDS[feed].export_name)

    def export(self, feed: str) -> DataFrame:
        """Read the full export with the declared schema."""
        return self._read(FEEDS[feed].export_name, FEEDS[feed].columns)

    def updates(self, feed: str) -> DataFrame:
        """Read the incremental loads delivered after the export."""
        return self._read(FEEDS[feed].updates_name, FEEDS[feed].update_columns)

    def with_updates(self, feed: str) -> DataFrame:
        """Union the export with all updates, matching what the next full export would contain."""
        return self.export(feed).unionByName(self.updates(feed).drop(ARRIVED_AT))

    def column_catalog(self) -> DataFrame:
        """Read the column names and comments of the company's other tables."""
        return self._read("column_catalog", CATALOG_COLUMNS)

    def _read(self, name: str, schema_ddl: str | None = None) -> DataFrame:
        uri = f"{self.location}/{self.aliases.get(name, name)}.parquet"
        if not self.aliases:
            return read_source(self.spark, uri, schema_ddl)
        canonical_names = {
            alias: canonical for canonical, alias in self.aliases.items()
        }
        df = read_source(self.spark, uri).withColumnsRenamed(canonical_names)
        return conform(df, schema_ddl) if schema_ddl else df
