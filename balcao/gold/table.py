"""Gold table definition, schema enforcement and write operations."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from balcao.sources.partitions import Dates
from balcao.sources.warehouse import Release


def apply_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select the columns of a DDL schema, applying their declared types and comments."""
    typed_columns = [
        col(field.name).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in StructType.fromDDL(schema_ddl)
    ]
    return df.select(*typed_columns)


@dataclass(frozen=True)
class GoldTable:
    """Definition of a business table in the gold layer.

    Attributes:
        name: The table's name within the gold layer.
        inputs: The names of the source tables passed to `build`, in order.
        build: The transformation that computes the table from its inputs.
        columns: The schema as a DDL string, with types and comments.
        partitioned_by: The date partition column, which lets readers prune by date.
        laid_out: Whether `build` already clusters rows by date, so writing needs no shuffle.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    columns: str
    partitioned_by: str | None = None
    laid_out: bool = False

    @property
    def table(self) -> str:
        """The table's qualified name in the warehouse."""
        return f"gold.{self.name}"

    def write(self, release: Release, df: DataFrame) -> None:
        """Overwrite the table with `df`, cast to the declared schema."""
        typed_df = apply_schema(df, self.columns)
        release.write(self.table, typed_df, self.partitioned_by, (), self.laid_out)

    def write_dates(self, release: Release, df: DataFrame, dates: Dates) -> None:
        """Overwrite the given date partitions with `df`, cast to the declared schema."""
        release.replace_dates(
            self.table, apply_schema(df, self.columns), dates, self.laid_out
        )

    def rebuild(self, release: Release) -> None:
        """Recompute and overwrite the table from the release's input tables."""
        self.write(release, self.build(*map(release.read, self.inputs)))
        release.note_sources(self.table, self.inputs)
