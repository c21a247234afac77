import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.functions import dates, numbers, text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [(" a b \t", "a b"), ("　x ", "x"), ("\x1cq\x1f", "q"), (None, None), ("  ", "")],
)
def test_strip_ws_covers_unicode_space(spark, raw, expected):
    assert one(spark, text.strip_ws, raw) == expected


def test_blank_to_null_and_default_region(spark):
    assert one(spark, text.strip_blank_to_null, " \t ") is None
    assert one(spark, lambda c: text.fill_default_text(c, "West"), None) == "West"
    assert one(spark, lambda c: text.fill_default_text(c, "West"), "") == "West"
    assert one(spark, lambda c: text.fill_default_text(c, "West"), " ") == " "


@pytest.mark.parametrize(
    "raw,expected",
    [("d'x-markt OUTLET", "D'X-Markt Outlet"), ("o'neil-mart OUTLET", "O'Neil-Mart Outlet"),
     ("SANKT torhausen", "Sankt Torhausen"), ("1st  stop--shop", "1st  Stop--Shop"), ("", "")],
)
def test_title_case_breaks_words_at_non_alphanumerics(spark, raw, expected):
    assert one(spark, text.title_case, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("Öz\tZOE", "zoe öz"), ("Öz, Zoe", "zoe öz,"), ("  Lee   Kim ", "kim lee"), ("   ", ""), ("b a a", "a a b")],
)
def test_name_match_key(spark, raw, expected):
    assert one(spark, text.name_match_key, raw) == expected


def test_normalize_status(spark):
    assert one(spark, text.normalize_status, " CANCELLED ") == "cancelled"
    assert one(spark, text.normalize_status, "  ") is None


@pytest.mark.parametrize("raw", ["2023-3-5", "5/3/2023", " 05.03.2023 ", "2023-03-05"])
def test_dates_in_three_forms(spark, raw):
    assert one(spark, dates.parse_multi_format_date, raw) == dt.date(2023, 3, 5)


@pytest.mark.parametrize(
    "raw", ["31/02/2023", "12/31/2023", "5/3/23", "2023-03-05 10:00", "0000-03-05", "TBD", "", None, "2023.03.05"]
)
def test_bad_dates_are_null(spark, raw):
    assert one(spark, dates.parse_multi_format_date, raw) is None


def test_date_form_classes(spark):
    rows = [("2024-3-5",), ("5/3/2024",), ("5.3.2024",), ("  ",), ("2024-02-30",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(dates.date_form_class("v")).collect()]
    assert got == ["year_month_day", "day_slash_month_year", "day_dot_month_year", "null", "invalid"]


def test_strict_int_rejects_float_text(spark):
    assert one(spark, lambda c: numbers.strict_int(c, "id"), " 12 ") == 12
    with pytest.raises(Exception, match="id is not an integer"):
        one(spark, lambda c: numbers.strict_int(c, "id"), "12.0")
    with pytest.raises(Exception, match="not an integer"):
        one(spark, lambda c: numbers.strict_int(c, "store_id", strip=False), " 7")


@pytest.mark.parametrize("raw,expected", [("2.9", 2), ("-2.9", -2), ("0", 0), (" 3.0 ", 3), ("", None), (None, None)])
def test_truncated_quantity(spark, raw, expected):
    assert one(spark, lambda c: numbers.strict_truncated_int(c, "qty", "int"), raw) == expected


def test_junk_quantity_stops(spark):
    with pytest.raises(Exception, match="qty is not a number"):
        one(spark, lambda c: numbers.strict_truncated_int(c, "qty", "int"), "two")


def test_money_rounds_half_away_from_zero(spark):
    assert one(spark, lambda c: numbers.strict_money(c, "price"), "2.675") == Decimal("2.68")
    assert one(spark, lambda c: numbers.strict_money(c, "price"), "-2.675") == Decimal("-2.68")
    assert one(spark, lambda c: numbers.strict_money(c, "price"), None) is None
    with pytest.raises(Exception, match="price is not a two-decimal amount"):
        one(spark, lambda c: numbers.strict_money(c, "price"), "100000000")


def test_percent_is_null_on_zero_total(spark):
    df = spark.createDataFrame([(7, 19), (1, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(numbers.percent("a", "b")).collect()]
    assert got == [Decimal("36.84"), None]


def test_line_total_overflow_stops(spark):
    df = spark.createDataFrame([(2, Decimal("99999999.99"))], "q int, p decimal(10,2)")
    with pytest.raises(Exception):
        df.select(numbers.line_total("q", "p")).collect()


def test_strict_rules_hold_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="line total beyond"):
            df = spark.createDataFrame([(2, Decimal("99999999.99"))], "q int, p decimal(10,2)")
            df.select(numbers.line_total("q", "p")).collect()
        with pytest.raises(Exception, match="qty is not a number in range"):
            one(spark, lambda c: numbers.strict_truncated_int(c, "qty", "int"), "1e12")
        with pytest.raises(Exception, match="is not an integer"):
            one(spark, lambda c: numbers.strict_int(c, "id"), "99999999999999999999")
        with pytest.raises(Exception, match="two-decimal amount"):
            one(spark, lambda c: numbers.strict_money(c, "price"), "100000000")
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
