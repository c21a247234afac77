"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import strip_blank_to_null

# The three written forms a date may take, in the order they are tried:
# (class name, shape the whole text must have, Spark datetime pattern).
# Day and month have one or two digits, the year exactly four and not 0000.
DATE_FORMS = [
    ("year_month_day", r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    ("day_slash_month_year", r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$", "d/M/yyyy"),
    ("day_dot_month_year", r"^[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}$", "d.M.yyyy"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_in_form(c: Column | str, shape: str, pattern: str) -> Column:
    """Parse already-stripped text in one form; NULL unless it is a real day of year 1 or later."""
    col = _col(c)
    return F.when(col.rlike(shape), F.try_to_date(col, pattern))


def parse_multi_format_date(c: Column | str) -> Column:
    """Strip, then read year-month-day, day/month/year or day.month.year.

    Blank text, junk, impossible calendar days and two-digit years give NULL.
    """
    s = strip_blank_to_null(c)
    return F.coalesce(*[parse_in_form(s, shape, pattern) for _, shape, pattern in DATE_FORMS])


def date_form_class(c: Column | str) -> Column:
    """Name the written form of a date: 'null', one of DATE_FORMS' names, or 'invalid'."""
    s = strip_blank_to_null(c)
    expr = F.when(s.isNull(), F.lit("null"))
    for name, shape, pattern in DATE_FORMS:
        expr = expr.when(parse_in_form(s, shape, pattern).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("invalid"))


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. Monday."""
    return F.date_format(_col(d), "EEEE")


def quarter_code(year: Column | str, quarter: Column | str) -> Column:
    """One integer per calendar quarter: year * 10 + quarter."""
    return _col(year) * 10 + _col(quarter)


def quarter_index(d: Column | str) -> Column:
    """Consecutive quarter number (year * 4 + quarter - 1), so later quarters differ by their distance."""
    col = _col(d)
    return F.year(col) * 4 + F.quarter(col) - 1
