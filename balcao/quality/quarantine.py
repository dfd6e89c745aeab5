"""Quarantine tables for incoming rows that violate a FAIL rule, stored raw so they can be fixed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, size, struct

from balcao.operators.joins import not_matching
from balcao.quality.rules import broken_rules, passes_rules
from balcao.silver.entity import Entity
from balcao.sources.warehouse import Release


def quarantine_table(entity: Entity) -> str:
    """Return the name of the entity's quarantine table."""
    return f"quarantine.{entity.name}"


def rejected_rows(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return raw rows that fail validation once cleaned, with `broken_rules` and `broken_count`."""
    cleaned_df = entity.each_row(raw_df.withColumn("_raw", struct(*raw_df.columns)))
    return (
        cleaned_df.filter(~passes_rules(entity.rules))
        .withColumn("_broken", broken_rules(entity.rules))
        .select(
            "_raw.*",
            array_join("_broken", ",").alias("broken_rules"),
            size("_broken").alias("broken_count"),
        )
    )


def quarantine(release: Release, entity: Entity, raw_df: DataFrame) -> None:
    """Append a batch's rejected rows to the quarantine table.

    Duplicates within the batch are preserved, but replaying the same batch is idempotent.
    """
    table = quarantine_table(entity)
    rejected_df = rejected_rows(entity, raw_df)
    if table in release.tables:
        rejected_df = not_matching(
            rejected_df, release.read(table).distinct(), raw_df.columns
        )
    release.append(table, rejected_df)
