"""Detect unusually high or low competitor quotes that are likely collection errors.

Log price is modelled as a product level plus a competitor offset plus noise. All three are
estimated with medians or other quantiles, so they are robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from balcao.functions.labels import first_matching_label
from balcao.functions.money import to_money
from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.quality.rules import passes_rules
from balcao.silver.competitor_prices import QUOTES, attach_own_price
from balcao.sources.scratch import checkpoint_rows

# A quote more than this many standard deviations from its expected price is an anomaly.
MAX_SCORE = 4.0

# Our own price counts as this many quotes, so a single bad quote cannot set its own expected price.
_OWN_PRICE_WEIGHT = 2

# Shrinkage strength: a competitor's offset gets half weight at this many quotes.
_SHRINKAGE_PRIOR_QUOTES = 30

# 80% of normally distributed noise lies within this many standard deviations.
_NOISE_SHARE, _NOISE_DEVIATIONS = 0.8, 1.2816

# Noise floor: a 1% deviation is considered normal even when prices never vary.
_MIN_NOISE = 0.01


def score_quote_anomalies(
    raw_quotes: DataFrame, products: DataFrame, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return each distinct valid quote with its expected price, anomaly score and verdict.

    The verdict is `TOO_LOW`, `TOO_HIGH` or `PLAUSIBLE`. The rule-based `suspect_price` flag is
    included for comparison. Unknown products are scored using only their competitor quotes.
    """
    cleaned = QUOTES.each_row(annotate_hot_keys(raw_quotes, ["product_id"]))
    valid = cleaned.filter(passes_rules(QUOTES.rules)).distinct()
    with_own_price = attach_own_price(valid, products).withColumn(
        "shop", xxhash64("competitor")
    )
    quotes = annotate_hot_keys(checkpoint_rows(with_own_price), ["shop"])

    markup = log("competitor_price") - log("our_price")
    weight = count(markup) / (count(markup) + _SHRINKAGE_PRIOR_QUOTES)
    offsets = quotes.groupBy("shop").agg(
        zeroifnull(_approx_median(markup) * weight).alias("offset")
    )
    adjusted = lookup(quotes, offsets, "shop").withColumn(
        "vote", log("competitor_price") - col("offset")
    )

    own_log_prices = products.select(
        "product_id", explode(array_repeat(log("current_price"), _OWN_PRICE_WEIGHT))
    )
    log_prices = adjusted.select("product_id", "vote").union(own_log_prices)
    levels = log_prices.groupBy("product_id").agg(
        _approx_median(col("vote")).alias("level")
    )
    fitted = checkpoint_rows(
        lookup(adjusted, levels, "product_id").withColumn("error", expr("vote - level"))
    )

    robust_stddev = percentile_approx(F.abs("error"), _NOISE_SHARE) / _NOISE_DEVIATIONS
    z_score = (
        col("error") / fitted.agg(greatest(robust_stddev, lit(_MIN_NOISE))).scalar()
    )
    verdicts = {"TOO_LOW": z_score < -max_score, "TOO_HIGH": z_score > max_score}
    return fitted.select(
        "product_id",
        "competitor",
        "collected_at",
        "competitor_price",
        "our_price",
        to_money(expr("exp(level + offset)")).alias("expected_price"),
        F.abs(z_score).alias("anomaly_score"),
        first_matching_label(verdicts, "PLAUSIBLE").alias("verdict"),
        "suspect_price",
    )


def _approx_median(value: Column) -> Column:
    """Approximate the median with a bounded, mergeable sketch to avoid materializing any group."""
    return percentile_approx(value, 0.5)
