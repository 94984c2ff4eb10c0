"""Cell rules on hand-made values, including malformed and boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.dates import parse_date, parse_month_year, parse_time_of_day
from tillstar.functions.numbers import normalize_weight_kg, parse_price, to_number, weight_class, whole_number_in_range
from tillstar.functions.text import (
    canonicalize_by_substring,
    digits_only,
    keep_if_length,
    keep_if_matches,
    normalize_phone,
    null_if_contains,
    null_if_single_token,
)


def apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_names_allow_ascii_letters_and_hyphen_only(spark):
    got = apply(spark, ["Mary-Jo", "Zoë", "O'Hara", "Mary Jo", None], lambda c: null_if_contains(c, rules.NAME_FORBIDDEN))
    assert got == ["Mary-Jo", None, None, None, None]


def test_store_code_pattern(spark):
    got = apply(spark, ["WEB-0000000A", "st-0000000A", "ST-123", "ST-0000000A\n"],
                lambda c: keep_if_matches(c, rules.STORE_CODE_PATTERN))
    assert got == ["WEB-0000000A", None, None, None]


def test_product_code_patterns_differ_between_catalogue_and_fact(spark):
    values = ["A1-12345x", "11-123456x"]
    assert apply(spark, values, lambda c: keep_if_matches(c, rules.PRODUCT_CODE_PATTERN)) == [None, "11-123456x"]
    assert apply(spark, values, lambda c: keep_if_matches(c, rules.ORDER_PRODUCT_CODE_PATTERN)) == ["A1-12345x", None]


def test_card_numbers_keep_12_to_19_digits(spark):
    got = apply(spark, ["??400000000001", "40000000001", "40000000000000000001", "4000-0000-0000-0001"],
                lambda c: keep_if_length(digits_only(c), 12, 19))
    assert got == ["400000000001", None, None, "4000000000000001"]


def test_whole_number_parts_keep_original_text(spark):
    got = apply(spark, ["7", "07", "7.0", "7.5", "13", "NULL", " 7 "], lambda c: whole_number_in_range(c, 1, 12))
    assert got == ["7", "07", "7.0", None, None, None, " 7 "]
    years = apply(spark, ["1979", "1980", "2022", "2023"], lambda c: whole_number_in_range(c, 1980, 2022))
    assert years == [None, "1980", "2022", None]


def test_single_word_address_is_nulled(spark):
    assert apply(spark, ["XK3Q9", "1 High St", " lone ", None], null_if_single_token) == [None, "1 High St", None, None]


def test_phone_keeps_last_ten_digits_without_leading_zeros(spark):
    got = apply(spark, ["+44 (0)20 7946 0001", "030 123456", "202-555-0100x12", "0000", None], normalize_phone)
    assert got == ["2079460001", "30123456", "2555010012", "", None]


def test_continent_takes_first_label_contained(spark):
    got = apply(spark, ["xxEurope", "America/Europe", "europe", "America"],
                lambda c: canonicalize_by_substring(c, rules.CONTINENTS))
    assert got == ["Europe", "Europe", None, "America"]


def test_dates(spark):
    got = apply(spark, ["2020-1-5", "2020/01/05", "2021-02-30", "March 1999 04", "20201-01-05", "2020-01-05"], parse_date)
    assert got == [dt.date(2020, 1, 5), None, None, None, None, dt.date(2020, 1, 5)]


def test_month_year_pivots_at_69(spark):
    got = apply(spark, ["09/26", "09/68", "09/69", "13/26", "9/26"], parse_month_year)
    assert got == [dt.date(2026, 9, 1), dt.date(2068, 9, 1), dt.date(1969, 9, 1), None, dt.date(2026, 9, 1)]


def test_time_of_day(spark):
    assert apply(spark, ["7:5:3", "24:00:00", "23:59:59", "12:60:00"], parse_time_of_day) == [
        "07:05:03", None, "23:59:59", None
    ]


def test_numbers_reject_special_values(spark):
    assert apply(spark, ["1e2", "4x2", "12d", "NaN", "inf", " 5 ", "-.5", "1."], to_number) == [
        100.0, None, None, None, None, 5.0, -0.5, 1.0
    ]


def test_prices(spark):
    got = apply(spark, ["£9.99", "£1,299.00", "$5", "££5£"], parse_price)
    assert [None if v is None else float(v) for v in got] == [9.99, None, None, 5.0]


@pytest.mark.parametrize(
    "text,kg",
    [
        ("1.6kg", 1.6), ("480g", 0.48), ("82g .", 0.08), ("250ml", 0.25), ("100oz", 2.84), ("4g", 0.0),
        ("5KG", None), ("3lb", None), ("6 x 150g", 0.9), ("2 x 1kg", None), ("2 x 100ml", None),
        ("12x100g", None), (None, None), ("", None),
    ],
)
def test_weight_conversion(spark, text, kg):
    assert apply(spark, [text], normalize_weight_kg) == [kg]


def test_weight_classes(spark):
    got = apply(spark, [1.99, 2.0, 40.5, 140.5, None], weight_class, "double")
    assert got == ["Light", "Mid_Sized", "Heavy", "Truck_Required", None]
