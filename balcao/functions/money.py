"""Exact decimal money arithmetic. Prices are rounded once, at ingestion, and stay decimal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(18,2)"
PERCENT_TYPE = "decimal(18,2)"
# Wider type for sums that would overflow AMOUNT_TYPE.
EXACT_SUM_TYPE = "decimal(28,2)"


def to_money(value: Column) -> Column:
    """Cast to a price, rounding half up to cents; null on NaN, infinity or overflow."""
    return value.try_cast(PRICE_TYPE)


def to_amount(value: Column) -> Column:
    """Cast to a monetary amount; null on overflow, so a single outlier cannot fail the job."""
    return value.try_cast(AMOUNT_TYPE)


def line_revenue(quantity: Column, price: Column) -> Column:
    """Multiply the quantity by an already rounded price."""
    return to_amount(quantity * price)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group; null if there are none or the sum overflows."""
    return to_amount(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return coalesce(amount, lit(0)).cast(AMOUNT_TYPE)


def rounded_mean(amount: Column | str) -> Column:
    """Compute a group's SQL decimal average, which has scale 6, and round it to two places."""
    return F.round(avg(amount), 2).cast(AMOUNT_TYPE)


def mean_from_sum(amount: Column | str, count: Column | str) -> Column:
    """Reproduce `rounded_mean` from an exact sum and its value count; null if the count is 0."""
    return F.round(F.round(try_divide(amount, count), 6), 2).cast(AMOUNT_TYPE)


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide and round half away from zero to two places; null if the divisor is 0."""
    return F.round(try_divide(amount, divisor), 2)


def mean_price(price: Column | str) -> Column:
    """Average the non-null prices in a group, rounding only once, to cents."""
    return divide_to_cents(F.sum(price), F.count(price)).cast(PRICE_TYPE)


def percent_gap(value: Column, base: Column) -> Column:
    """Return the signed percentage difference of `value` from `base`; null if `base` is 0."""
    return divide_to_cents((value - base) * 100, base).try_cast(PERCENT_TYPE)
