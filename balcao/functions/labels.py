"""Business labels and data quality flags."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from balcao import policy


def first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the first label whose condition is true, or the default."""
    matches = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*matches, lit(default))


def price_band(
    price: Column, thresholds: Mapping[str, int] = policy.PRICE_BAND_FLOORS
) -> Column:
    """Return the highest band whose threshold the price strictly exceeds."""
    conditions = {band: price > threshold for band, threshold in thresholds.items()}
    return first_matching_label(conditions, policy.BASE_PRICE_BAND)


def segment_label(
    revenue: Column, thresholds: Mapping[str, int] = policy.SEGMENT_FLOORS
) -> Column:
    """Return the highest segment whose threshold the revenue meets or exceeds."""
    conditions = {
        segment: revenue >= threshold for segment, threshold in thresholds.items()
    }
    return first_matching_label(conditions, policy.BASE_SEGMENT)


def price_position(
    our_price: Column, lowest: Column, mean: Column, highest: Column
) -> Column:
    """Classify our price against the market. Min and max checks take precedence over the mean."""
    conditions = {
        policy.MOST_EXPENSIVE: our_price > highest,
        policy.CHEAPEST: our_price < lowest,
        policy.ABOVE_MEAN: our_price > mean,
        policy.BELOW_MEAN: our_price < mean,
    }
    return first_matching_label(conditions, policy.AT_MEAN)


def flag_suspect_price(
    competitor_price: Column,
    our_price: Column,
    ratio: Decimal = policy.SUSPECT_PRICE_RATIO,
) -> Column:
    """Flag a competitor price that is implausibly far below ours; null if either price is null.

    The ratio is a decimal because a float would flag some prices exactly at the threshold.
    """
    return competitor_price < our_price * lit(ratio)


def flag_sold_before_listing(sold_at: Column, created_at: Column) -> Column:
    """Flag a sale that precedes its product's creation; false if `created_at` is null."""
    return when(created_at.isNull(), False).otherwise(sold_at < created_at)
