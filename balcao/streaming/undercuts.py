"""Join the sales and quote streams to find sales made soon after a cheaper competitor quote.

Either side may arrive arbitrarily late, so both are stored in a deduplicated price events table.
A match is emitted when its second side arrives, so no pair is compared twice. Matching events are
within a day of each other, so each micro-batch reads only those date partitions of the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, to_date

from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.operators.sieve import bloom_anti_join, bloom_prefilter
from balcao.quality.rules import passes_rules
from balcao.session import run_concurrently
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.sales import SALES
from balcao.sources.partitions import Dates
from balcao.sources.scratch import HIGH_COMPRESSION_CODEC, stash
from balcao.sources.warehouse import Release
from balcao.streaming.job import StreamJob

PRICE_EVENTS = "live.price_events"
UNDERCUT_SALES = "live.undercut_sales"


def undercut_sales_job() -> StreamJob:
    """Build a job that joins the raw sales and quote streams and appends each match once."""
    return StreamJob(UNDERCUT_SALES, _append_matches, price_events)


def price_events(raw_sales: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Union valid sales and valid timestamped quotes; `source` is the sale id or the competitor."""
    sales = (
        SALES.each_row(raw_sales)
        .filter(passes_rules(SALES.rules))
        .select(lit(True), "sale_id", "product_id", "sold_at", "unit_price")
    )
    quotes = (
        QUOTES.each_row(raw_quotes)
        .filter(passes_rules(QUOTES.rules) & isnotnull("collected_at"))
        .select(
            lit(False), "competitor", "product_id", "collected_at", "competitor_price"
        )
    )
    events = sales.union(quotes).toDF(
        "is_sale", "source", "product_id", "time", "price"
    )
    return events.withColumn("day", to_date("time"))


def undercuts(sale_events: DataFrame, quote_events: DataFrame) -> DataFrame:
    """Join each sale to every cheaper quote for its product in the 24 hours up to the sale.

    Each quote is exploded to its own day and the next, turning the range join into an equi-join.
    Hot product keys are salted to spread a single day's sales across all tasks.
    """
    sales = sale_events.selectExpr(
        "source AS sale_id",
        "time AS sold_at",
        "product_id",
        "price AS unit_price",
        "day",
    )
    quotes = quote_events.selectExpr(
        "source AS competitor",
        "time AS collected_at",
        "price AS competitor_price",
        "product_id",
        "explode(array(day, day + 1)) AS day",
    )
    annotated_sales = annotate_hot_keys(sales, ["product_id"])
    return (
        lookup(
            annotated_sales, quotes, ["product_id", "day"], "inner", salt_by="sale_id"
        )
        .filter("competitor_price < unit_price")
        .filter(
            "collected_at <= sold_at AND sold_at < collected_at + INTERVAL 24 HOURS"
        )
        .select(
            *sales.drop("day").columns, "competitor", "collected_at", "competitor_price"
        )
    )


def _append_matches(release: Release, batch_df: DataFrame) -> None:
    incoming = stash(batch_df.distinct(), release.spark, HIGH_COMPRESSION_CODEC)
    scan_days = incoming.selectExpr(
        "explode(array(day, if(is_sale, day - 1, day + 1))) AS day"
    )
    existing = Dates.of(scan_days, "day").select(
        release.read_or_empty(PRICE_EVENTS, incoming)
    )
    candidate_duplicates = stash(bloom_prefilter(existing, incoming, incoming.columns))
    new = stash(bloom_anti_join(incoming, candidate_duplicates, incoming.columns))
    sale_matches = undercuts(
        new.filter("is_sale"), existing.unionByName(new).filter("NOT is_sale")
    )
    quote_matches = undercuts(existing.filter("is_sale"), new.filter("NOT is_sale"))
    run_concurrently(
        release.spark,
        lambda: release.append(PRICE_EVENTS, new, "day"),
        lambda: release.append(
            UNDERCUT_SALES, sale_matches.union(quote_matches).hint("rebalance")
        ),
    )
