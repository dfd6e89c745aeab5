"""Merge rows into a stored table by key, at a cost that scales with the change, not the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from balcao.operators.dedupe import dedupe_by_key
from balcao.operators.joins import union_all
from balcao.operators.sieve import bloom_anti_join, bloom_semi_join
from balcao.sources.partitions import Dates
from balcao.sources.scratch import HIGH_COMPRESSION_CODEC, stash
from balcao.sources.warehouse import Release


@dataclass(frozen=True)
class Change:
    """The rows removed from and added to a table. An updated row has a version in each."""

    removed: DataFrame
    added: DataFrame

    @classmethod
    def between(cls, old: DataFrame, new: DataFrame) -> "Change":
        """Eagerly compute the diff between two DataFrames, each of which has distinct rows."""
        signed = union_all(
            [new.withColumn("_side", lit(1)), old.withColumn("_side", lit(-1))]
        )
        net_counts = signed.groupBy(*signed.drop("_side").columns).agg(
            F.sum("_side").alias("_side")
        )
        diff = stash(net_counts.filter("_side != 0"), codec=HIGH_COMPRESSION_CODEC)
        return cls(*(diff.filter(f"_side = {sign}").drop("_side") for sign in (-1, 1)))

    def rows(self) -> DataFrame:
        """Return the union of the removed and added rows."""
        return self.removed.union(self.added)

    def of_columns(self, *columns: str) -> "Change":
        """Recompute the diff over only the given columns, which must include the key."""
        return Change.between(
            self.removed.select(*columns), self.added.select(*columns)
        )

    def apply(
        self,
        release: Release,
        table: str,
        keys: Sequence[str],
        partitioned_by: str | None = None,
    ) -> None:
        """Apply the change to a table, creating the table if it does not exist.

        If it is partitioned, only dates with removed rows are rewritten; new rows are appended.
        """
        existing = release.read_or_empty(table, self.added)
        dates = Dates.of(self.removed, partitioned_by) if partitioned_by else None
        rows_to_rewrite = existing if dates is None else dates.select(existing)
        merged = union_all(
            [bloom_anti_join(rows_to_rewrite, self.removed, keys), self.added]
        )
        if dates is None:
            release.write(table, merged)
        else:
            release.replace_dates(table, merged, dates)


def upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the highest `precedence` per key, preferring the incoming row on ties."""
    combined = union_all([existing, incoming.withColumn("_incoming", lit(True))])
    return dedupe_by_key(combined, keys, [*precedence, "_incoming"]).drop("_incoming")


def merge(
    release: Release,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
) -> Change:
    """Upsert rows into a stored table, comparing only existing rows that match an incoming key.

    For a partitioned table, a scan of just the key and date columns finds the affected partitions.
    """
    incoming = stash(incoming, codec=HIGH_COMPRESSION_CODEC)
    existing = release.read(table)
    partitioned_by = release.tables[table].partitioned_by
    if partitioned_by:
        existing = Dates.of(
            bloom_semi_join(existing, incoming, keys), partitioned_by
        ).select(existing)
    matched = stash(
        bloom_semi_join(existing, incoming, keys), codec=HIGH_COMPRESSION_CODEC
    )
    change = Change.between(matched, upsert_rows(matched, incoming, keys, precedence))
    change.apply(release, table, keys, partitioned_by)
    return change
