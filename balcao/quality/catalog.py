"""Find undocumented gold columns in this warehouse or in any column catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from balcao.session import literal_table
from balcao.sources.feeds import CATALOG_COLUMNS
from balcao.sources.warehouse import Snapshot

# Name prefix of the internal tables that back materialized views.
HELPER_TABLE_PREFIX = "__materialization"


def column_catalog(snapshot: Snapshot) -> DataFrame:
    """Return `table_schema`, `table_name`, `column_name` and `comment` for each stored column."""
    rows = []
    for qualified_name in snapshot.tables:
        layer, _, table = qualified_name.rpartition(".")
        rows += [
            (layer, table, field.name, field.metadata.get("comment"))
            for field in snapshot.schema(qualified_name)
        ]
    return literal_table(snapshot.spark, rows, CATALOG_COLUMNS)


def uncommented_columns(catalog: DataFrame) -> DataFrame:
    """Return gold columns with a null or empty comment, excluding internal helper tables."""
    return (
        catalog.filter("table_schema = 'gold' AND (comment IS NULL OR comment = '')")
        .filter(~col("table_name").startswith(HELPER_TABLE_PREFIX))
        .select("table_name", "column_name")
    )
