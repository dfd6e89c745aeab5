"""Boundary and edge case tests for column expressions."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct, when

from balcao.functions import dates, labels, money, text
from balcao.session import literal_table
from tests.samples import at

PRICE = money.PRICE_TYPE


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against typed (*inputs, expected) cases."""

    def assert_cases(column_fn, dtypes, cases):
        def coerce_value(value, dtype):
            return Decimal(value) if dtype == PRICE and value is not None else value

        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
        input_df = literal_table(
            spark, [list(map(coerce_value, case, dtypes)) for case in cases], schema
        )
        results = input_df.select(column_fn(*map(col, input_df.columns))).collect()
        assert [result for (result,) in results] == [case[-1] for case in cases]

    return assert_cases


def test_to_money_rounds_half_up_and_returns_null_for_invalid_values(check):
    cases = [
        (1.005, Decimal("1.01")),
        (-1.005, Decimal("-1.01")),
        (0.004, Decimal("0.00")),
        (99_999_999.99, Decimal("99999999.99")),
        (99_999_999.995, None),
        (math.nan, None),
        (math.inf, None),
        (None, None),
    ]
    check(money.to_money, ["double"], cases)


def test_line_revenue_is_null_on_overflow(check):
    cases = [(3, "1.01", Decimal("3.03")), (10**18, "1.00", None), (None, "1.00", None)]
    check(money.line_revenue, ["bigint", PRICE], cases)


def test_percent_gap_rounds_half_away_from_zero(check):
    cases = [
        ("200.01", "200.00", Decimal("0.01")),
        ("199.99", "200.00", Decimal("-0.01")),
        ("1.00", "3.00", Decimal("-66.67")),
        ("1.00", "0.00", None),
        (None, "1.00", None),
    ]
    check(money.percent_gap, [PRICE, PRICE], cases)


def test_mean_price_rounds_once_and_rounded_mean_rounds_twice(spark):
    price = when(col("id") < 10_000, Decimal("1.01")).otherwise(Decimal("1.00"))
    prices_df = spark.range(20_001).select(price.cast(money.AMOUNT_TYPE).alias("price"))
    means = prices_df.agg(
        money.mean_price("price"), money.rounded_mean("price")
    ).first()
    assert tuple(means) == (Decimal("1.00"), Decimal("1.01"))


def test_price_band_lower_bounds_are_exclusive(check):
    cases = [
        ("500.00", "BASICO"),
        ("500.01", "MEDIO"),
        ("1000.00", "MEDIO"),
        ("1000.01", "PREMIUM"),
        (None, "BASICO"),
    ]
    check(labels.price_band, [PRICE], cases)


def test_segment_lower_bounds_are_inclusive(check):
    cases = [
        (None, "REGULAR"),
        ("16999.99", "REGULAR"),
        ("17000.00", "TOP_TIER"),
        ("21999.99", "TOP_TIER"),
        ("22000.00", "VIP"),
    ]
    check(labels.segment_label, [PRICE], cases)


def test_price_position_uses_strict_min_and_max_comparisons(check):
    market_prices = ("90.00", "100.00", "110.00")
    cases = [
        ("111.00", *market_prices, "MAIS_CARO_QUE_TODOS"),
        ("110.00", *market_prices, "ACIMA_DA_MEDIA"),
        ("100.00", *market_prices, "NA_MEDIA"),
        ("90.00", *market_prices, "ABAIXO_DA_MEDIA"),
        ("89.00", *market_prices, "MAIS_BARATO_QUE_TODOS"),
        (None, *market_prices, "NA_MEDIA"),
    ]
    check(labels.price_position, [PRICE] * 4, cases)


def test_quote_at_exactly_sixty_percent_is_not_suspect(check):
    cases = [("3.09", "5.15", False), ("3.08", "5.15", True), ("3.08", None, None)]
    check(labels.flag_suspect_price, [PRICE, PRICE], cases)


def test_sale_at_listing_time_is_not_flagged(check):
    listed_at = at("2025-06-01 12:00:00")
    cases = [
        (listed_at, listed_at, False),
        (at("2025-06-01 11:59:59"), listed_at, True),
        (None, listed_at, None),
        (None, None, False),
    ]
    check(labels.flag_sold_before_listing, ["timestamp_ntz"] * 2, cases)


def test_person_name_strips_one_leading_title_on_exact_match(check):
    # All names are synthetic.
    cases = [
        ("Sra. maria DA conceição", "Maria Da Conceição"),
        ("Srta.\t  bia ", "Bia"),
        ("Dr.Ana", "Dr.ana"),
        ("dr. ana", "Dr. Ana"),
        ("Sr. Dr. ana", "Dr. Ana"),
        (" Dr. ana", "Dr. Ana"),
        ("Drs ana", "Drs Ana"),
        ("ÉVA d'ávila-luz", "Éva D'ávila-luz"),
        ("", ""),
        (None, None),
    ]
    check(text.person_name, ["string"], cases)


def test_words_tokenizes_without_truncation(check):
    cases = [
        ('Kit ÁGIL 15", 限定', ["kit", "ágil", "限定"]),
        ("a " * 5000, ["a"] * 5000),
        (None, []),
    ]
    check(text.words, ["string"], cases)


def test_iso_timestamps_are_parsed_as_wall_clock_time(check):
    cases = [
        ("2025-03-09 02:30:00", at("2025-03-09 02:30")),
        ("2025-12-13T08:00:00Z", at("2025-12-13 08:00")),
        ("2025-12-13 08:00:00-03:00", at("2025-12-13 08:00")),
        ("  2025-12-13 ", at("2025-12-13")),
        *(
            (invalid, None)
            for invalid in ("13/12/2025", "2025-02-30", "2025", "", None)
        ),
    ]
    check(dates.parse_timestamp, ["string"], cases)


def test_strict_parsing_raises_on_invalid_timestamp_but_allows_null(check):
    def parse_strict(column):
        return dates.parse_timestamp(column, strict=True)

    check(parse_strict, ["string"], [("2025-12-13", at("2025-12-13")), (None, None)])
    with pytest.raises(PySparkException, match="13/12/2025"):
        check(parse_strict, ["string"], [("13/12/2025", None)])


def test_weekday_columns_start_on_sunday_and_propagate_null(check):
    cases = [
        (date(2025, 12, 13), (7, "Sábado")),
        (date(2025, 12, 14), (1, "Domingo")),
        (None, (None, None)),
    ]
    check(lambda day: struct(*dates.weekday_columns(day).values()), ["date"], cases)


def test_hour_start_ignores_session_time_zone_dst_gap(check):
    check(
        dates.hour_start,
        ["date", "int"],
        [(date(2025, 3, 9), 2, at("2025-03-09 02:00"))],
    )
