"""Identify the date partitions of a table that are affected by a change."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Dates:
    """Distinct values of a date column, as strings. Cardinality stays low regardless of row count.

    Spark does all conversion and arithmetic, so any valid Spark date is supported, as is null.
    """

    column: str
    values: frozenset[str | None] = frozenset()

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Dates":
        """Collect the distinct dates in a column."""
        dates_df = df.select(col(column).cast("string")).distinct()
        return cls(column, frozenset(value for (value,) in dates_df.collect()))

    def __bool__(self) -> bool:
        return bool(self.values)

    def select(self, df: DataFrame) -> DataFrame:
        """The rows on these dates. If a table is partitioned by the column, no others are read."""
        literals = ", ".join(
            f"DATE '{value}'" for value in sorted(self.values - {None})
        )
        predicate = expr(f"`{self.column}` IN ({literals})") if literals else lit(False)
        return df.filter(
            predicate | isnull(self.column) if None in self.values else predicate
        )

    def cover(self, partition_path: str) -> bool:
        """Return whether a partition path matches one of these dates."""
        value = unquote(partition_path.rpartition(f"/{self.column}=")[2])
        return (None if value == _NULL_PARTITION else value) in self.values
