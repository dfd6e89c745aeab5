"""Streaming jobs on raw competitor quotes: price positions and suspect-price alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, trunc

from balcao.gold.price_competitiveness import compute_market_positions
from balcao.incremental.merge import Change, upsert_rows
from balcao.operators.joins import matching, not_matching, annotate_hot_keys
from balcao.quality.rules import passes_rules
from balcao.session import run_concurrently
from balcao.silver.competitor_prices import QUOTES, attach_own_price
from balcao.silver.products import PRODUCTS
from balcao.sources.partitions import Dates
from balcao.sources.scratch import stash
from balcao.sources.warehouse import Release
from balcao.streaming.changelog import Changelog
from balcao.streaming.job import StreamJob

CURRENT_QUOTES = Changelog("live.competitor_prices", QUOTES.key)
PRICE_POSITIONS = Changelog("live.price_positions", PRODUCTS.key)
SUSPECT_QUOTES = "live.suspect_quotes"


def price_positions_job() -> StreamJob:
    """Build a job that maintains the market prices and price position of each known product.

    Each micro-batch writes only the changed quotes and the positions of the affected products.
    """
    return StreamJob(
        PRICE_POSITIONS.table, _update_positions, result=PRICE_POSITIONS.current
    )


def suspect_quotes_job() -> StreamJob:
    """Build a job that appends one alert per implausibly low quote, ignoring duplicates."""
    return StreamJob(
        SUSPECT_QUOTES, _raise_alerts, result=lambda alerts: alerts.drop("month")
    )


def _update_positions(release: Release, batch_df: DataFrame) -> None:
    incoming = stash(QUOTES.current(batch_df), release.spark)
    existing = stash(
        CURRENT_QUOTES.look_up(release, incoming.select(*PRODUCTS.key), incoming)
    )
    merged = upsert_rows(existing, incoming, QUOTES.key, QUOTES.precedence)
    changed_quotes = Change.between(existing, merged).added
    affected_quotes = matching(merged, changed_quotes, PRODUCTS.key)
    positions = compute_market_positions(
        release.read(PRODUCTS.table), affected_quotes
    ).select(
        "product_id",
        "competitor_count",
        "our_price",
        "market_avg",
        "market_min",
        "market_max",
        "price_position",
        "has_suspect_price",
    )
    run_concurrently(
        release.spark,
        lambda: CURRENT_QUOTES.put(release, changed_quotes),
        lambda: PRICE_POSITIONS.put(release, positions),
    )


def _raise_alerts(release: Release, batch_df: DataFrame) -> None:
    quotes = QUOTES.each_row(annotate_hot_keys(batch_df, ["product_id"])).filter(
        passes_rules(QUOTES.rules)
    )
    dedup_keys = ["product_id", "competitor", "collected_at", "competitor_price"]
    month = trunc(to_date("collected_at"), "month").alias("month")
    suspect_quotes = attach_own_price(quotes, release.read(PRODUCTS.table)).filter(
        "suspect_price"
    )
    alerts = stash(
        suspect_quotes.select(*dedup_keys, "our_price", month).distinct(), release.spark
    )
    # Duplicates share a timestamp, so only these alerts' month partitions need to be checked.
    existing = Dates.of(alerts, "month").select(
        release.read_or_empty(SUSPECT_QUOTES, alerts)
    )
    release.append(SUSPECT_QUOTES, not_matching(alerts, existing, dedup_keys), "month")
