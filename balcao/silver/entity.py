"""Transformation steps shared by all silver tables across rebuilds, merges and streaming."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from balcao.operators.dedupe import dedupe_by_key
from balcao.operators.joins import annotate_hot_keys
from balcao.operators.layout import repartition_by_date, with_source_file
from balcao.operators.sieve import dedupe_rare_repeats
from balcao.quality.rules import Rule

UPDATED_AT = "updated_at"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Entity:
    """Definition of a silver table and the transformations that build it from a feed.

    Every step passes unrecognized columns through.

    Attributes:
        name: The feed and table name.
        key: The primary key columns.
        precedence: The deduplication sort columns; the greatest parsed row per key is kept.
            They cover the whole row, so the result never depends on input order.
        columns: The output columns, in order.
        rules: The data quality rules for the output. Fail rules do not depend on the flags.
        foreign_keys: The join keys to other tables, which may be skewed.
        parse: Casts raw values to their final types before deduplication.
        derive: Cleans values and adds row-level derived columns.
        flag: Adds the flag columns that depend on the silver products table, if any.
        flag_many: A variant of `flag` optimized for full loads. Also receives the raw rows.
        rarely_repeated: Whether duplicate keys are rare within a load.
        corrected_by_updates: Whether rows from a later load overwrite existing rows regardless
            of `precedence`. If not, old and new rows are deduplicated by `precedence` alone.
        partitioned_by: The date partition column, for tables whose changes cluster by date.
    """

    name: str
    key: tuple[str, ...]
    precedence: tuple[str, ...]
    columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    foreign_keys: tuple[str, ...] = ()
    parse: Callable[[DataFrame], DataFrame] = _identity
    derive: Callable[[DataFrame], DataFrame] = _identity
    flag: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    flag_many: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] | None = None
    rarely_repeated: bool = False
    corrected_by_updates: bool = True
    partitioned_by: str | None = None

    @property
    def table(self) -> str:
        """The qualified table name in the warehouse."""
        return f"silver.{self.name}"

    @property
    def stamp(self) -> tuple[str, ...]:
        """The audit column recording which load last corrected a row; empty if not applicable."""
        return (UPDATED_AT,) if self.corrected_by_updates else ()

    def each_row(self, raw_df: DataFrame) -> DataFrame:
        """Parse and clean every row, without deduplicating or adding flags."""
        return self.derive(self.parse(raw_df))

    def current(self, raw_df: DataFrame) -> DataFrame:
        """Parse, deduplicate and clean the rows, omitting the flags to avoid their join."""
        return self.derive(dedupe_by_key(self.parse(raw_df), self.key, self.precedence))

    def winners(self, raw_df: DataFrame) -> DataFrame:
        """Parse a stored load and deduplicate it by key. May scan the input eagerly."""
        dedupe = dedupe_rare_repeats if self.rarely_repeated else dedupe_by_key
        return dedupe(self.parse(raw_df), self.key, self.precedence)

    def build(self, raw_df: DataFrame, products: DataFrame | None = None) -> DataFrame:
        """Build the final table. The silver `products` are required only if the table has flags."""
        return self._finished(raw_df, products).select(*self.columns)

    def build_laid_out(
        self, raw_df: DataFrame, products: DataFrame | None = None
    ) -> DataFrame:
        """Build the table like `build`, repartitioning for the write if it is partitioned."""
        if not self.partitioned_by:
            return self.build(raw_df, products)
        raw_df = with_source_file(raw_df)
        rows = repartition_by_date(
            self._finished(raw_df, products), self.partitioned_by, self.each_row(raw_df)
        )
        return rows.select(*self.columns)

    def flagged(self, rows: DataFrame, products: DataFrame | None) -> DataFrame:
        """Add the table's flag columns, if any, to cleaned rows."""
        return self.flag(rows, products) if self.flag else rows

    def _finished(self, raw_df: DataFrame, products: DataFrame | None) -> DataFrame:
        rows = self.derive(self.winners(annotate_hot_keys(raw_df, self.foreign_keys)))
        if self.flag_many:
            return self.flag_many(rows, products, raw_df)
        return self.flagged(rows, products)
