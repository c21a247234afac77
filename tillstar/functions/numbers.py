"""Strict numeric parsing, money and rounding expressions.

Parsing failures must stop a layer rather than silently become NULL, so the
strict parsers raise a named error from inside the plan (``raise_error``);
the ``try_`` variants return NULL instead and feed the data-quality reports.
All of them rely on ``try_cast`` plus explicit checks, so they behave the
same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import strip_ws

INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
NUMBER_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"  # leaves out NaN, Infinity and 12f
MONEY = "decimal(10,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _raise(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + ": '"), F.coalesce(value, F.lit("NULL")), F.lit("'")))


def _or_raise(parsed: Column, message: str, value: Column, result_type: str) -> Column:
    """``parsed``, worked out once; where it is NULL although ``value`` is not, the job stops."""
    return F.coalesce(parsed, F.when(value.isNotNull(), _raise(message, value).cast(result_type)))


def try_int(c: Column | str, strip: bool = True) -> Column:
    """Integer text to bigint, NULL when the text is not an integer."""
    s = strip_ws(c) if strip else _col(c)
    return F.when(s.rlike(INTEGER_SHAPE), s.try_cast("bigint"))


def strict_int(c: Column | str, what: str, strip: bool = True) -> Column:
    """Integer text to bigint; '12.0', junk or overflow stops the job. NULL stays NULL."""
    s = strip_ws(c) if strip else _col(c)
    return _or_raise(try_int(s, strip=False), f"{what} is not an integer", s, "bigint")


def try_number(c: Column | str) -> Column:
    """Stripped text to double, NULL when blank or not a decimal number."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_SHAPE), s.try_cast("double"))


def strict_truncated_int(c: Column | str, what: str, int_type: str = "bigint") -> Column:
    """Number text to an integer truncated toward zero ('3.0' -> 3, '-2.9' -> -2).

    Blank text gives NULL; text that is not a number stops the job.  Text
    without white space around it is read without stripping it first.
    """
    plain = F.when(_col(c).rlike(NUMBER_SHAPE), _col(c).try_cast("double")).try_cast(int_type)
    s = F.nullif(strip_ws(c), F.lit(""))
    return F.coalesce(plain, _or_raise(try_number(s).try_cast(int_type), f"{what} is not a number in range", s, int_type))


def try_money(c: Column | str) -> Column:
    """Text to two-decimal money rounded half away from zero; NULL if not a number or out of range."""
    return _col(c).try_cast(MONEY)


def strict_money(c: Column | str, what: str) -> Column:
    """Text to decimal(10,2), rounded half away from zero ('2.675' -> 2.68).

    NULL stays NULL; junk or a value beyond 99,999,999.99 stops the job.
    """
    return _or_raise(try_money(c), f"{what} is not a two-decimal amount", _col(c), MONEY)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price as money; NULL price gives NULL, overflow stops the job.

    Checked explicitly, so it stops the job whether or not the session runs
    in ANSI mode.
    """
    product = _col(quantity) * _col(price)
    return _or_raise(product.try_cast(MONEY), "line total beyond 99,999,999.99", product.cast("string"), MONEY)


def round_amount(c: Column | str, scale: int = 2) -> Column:
    """Round a decimal half away from zero (not banker's rounding)."""
    return F.round(_col(c), scale)


def percent(part: Column | str, total: Column | str, result_type: str = "decimal(27,2)") -> Column:
    """100 * part / total in decimal arithmetic, rounded to two decimals; NULL when total is 0 or NULL."""
    ratio = F.try_divide(F.lit(Decimal("100.0")) * _col(part), _col(total))
    return F.round(ratio, 2).cast(result_type)
