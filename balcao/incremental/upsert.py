"""Upsert daily loads into the silver tables.

A row that violates a fail rule is quarantined and not applied. Every stored row records when its
load arrived, so upserts are idempotent and order-independent: loads may be applied individually,
together, twice or out of order with the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from balcao.incremental.merge import Change, merge, upsert_rows
from balcao.operators.dedupe import dedupe_by_key
from balcao.quality.quarantine import quarantine
from balcao.quality.rules import passes_rules
from balcao.session import run_concurrently
from balcao.silver.entity import UPDATED_AT, Entity
from balcao.silver.products import PRODUCTS
from balcao.sources.feeds import ARRIVED_AT
from balcao.sources.scratch import HIGH_COMPRESSION_CODEC, stash
from balcao.sources.warehouse import Release


def prepare_updates(
    entity: Entity, updates: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Clean the updates, drop those that violate a fail rule and deduplicate by key.

    Any `extra_keys` are added to the entity's key for deduplication.
    """
    # Versions are ordered by their raw text, so capture it before `derive` cleans it.
    parsed = entity.parse(updates).withColumn("_precedence", struct(*entity.precedence))
    valid_updates = entity.derive(parsed).filter(passes_rules(entity.rules))
    order_by = (
        [ARRIVED_AT, "_precedence"] if entity.corrected_by_updates else ["_precedence"]
    )
    return dedupe_by_key(valid_updates, [*entity.key, *extra_keys], order_by).drop(
        "_precedence"
    )


def build_updated_view(
    entity: Entity, existing: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return a lazy view of the table with the updates applied, without computing flags."""
    return upsert_rows(
        existing, _deduplicate_updates(entity, updates), entity.key, _precedence(entity)
    )


def upsert(release: Release, entity: Entity, updates: DataFrame) -> Change:
    """Merge a feed's updates into its silver table, and quarantine the rejected rows."""

    def merge_valid_updates() -> Change:
        incoming = _deduplicate_updates(entity, updates)
        if entity.flag:
            incoming = entity.flag(
                stash(incoming, codec=HIGH_COMPRESSION_CODEC),
                release.read(PRODUCTS.table),
            )
        source_df = incoming.select(*entity.columns, *entity.stamp)
        return merge(release, entity.table, source_df, entity.key, _precedence(entity))

    change, _ = run_concurrently(
        release.spark, merge_valid_updates, lambda: quarantine(release, entity, updates)
    )
    return change


def _precedence(entity: Entity) -> tuple[str, ...]:
    return (*entity.stamp, *entity.precedence)


def _deduplicate_updates(entity: Entity, updates: DataFrame) -> DataFrame:
    deduplicated = prepare_updates(entity, updates)
    if entity.corrected_by_updates:
        return deduplicated.withColumnRenamed(ARRIVED_AT, UPDATED_AT)
    return deduplicated.drop(ARRIVED_AT)
