"""Date and time expressions. Timestamps are timezone-naive and ignore the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofweek,
    elt,
    lit,
    ltrim,
    make_dt_interval,
    month,
    raise_error,
    when,
    year,
)

from balcao import policy

TIMESTAMP_NTZ = "timestamp_ntz"


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse an ISO string as `timestamp_ntz`, ignoring surrounding spaces and any time zone.

    Invalid input returns null or, if `strict`, fails the job with an error quoting the value.
    """
    # The cast alone would also accept a bare year or year-month as a timestamp.
    starts_with_date = ltrim(text).like("____-__-__%")
    parsed = when(starts_with_date, text.try_cast(TIMESTAMP_NTZ))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Unreadable time: '"), text, lit("'")))
    return when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def weekday_name(weekday_num: Column, names: Sequence[str] = policy.WEEKDAYS) -> Column:
    """Map a weekday number, from 1 (Sunday) to 7 (Saturday), to its name."""
    return elt(weekday_num, *map(lit, names))


def weekday_columns(day: Column) -> dict[str, Column]:
    """Return the `weekday_num` and `weekday` expressions for a date."""
    weekday_num = dayofweek(day)
    return {"weekday_num": weekday_num, "weekday": weekday_name(weekday_num)}


def hour_start(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return day.cast(TIMESTAMP_NTZ) + make_dt_interval(hours=hour)


def calendar_months_between(day: Column, start: Column) -> Column:
    """Count the calendar months from the month of `start` to the month of `day`."""
    return (year(day) - year(start)) * 12 + month(day) - month(start)
