"""Text normalisation: Unicode-aware stripping, blank handling, lenient numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tallyspark.schemas import MONEY

# Unicode White_Space property, so tabs, newlines and no-break spaces count;
# Spark's trim() only removes the ASCII space.
_WS = r"\p{IsWhite_Space}"
_OUTER_WS = rf"^[{_WS}]+|[{_WS}]+$"

# Money as typed in a sheet cell: optional outer white space, optional minus,
# ASCII digits, optionally a point with one or two digits.
MONEY_TEXT = rf"^[{_WS}]*-?[0-9]+(\.[0-9]{{1,2}})?[{_WS}]*$"
# The same without the fraction.
INTEGER_TEXT = rf"^[{_WS}]*-?[0-9]+[{_WS}]*$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _OUTER_WS, "")


def is_blank(c: Column) -> Column:
    """NULL or the empty string (white space alone is not blank)."""
    return c.isNull() | (c == F.lit(""))


def blank_as_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def money_or_null(c: Column) -> Column:
    """The cell's value as decimal(18,2) when it is money text, else NULL."""
    return F.when(c.rlike(MONEY_TEXT), strip_ws(c).try_cast(MONEY))


def integer_or_null(c: Column) -> Column:
    """The cell's value as int when it is integer text, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), strip_ws(c).try_cast("int"))


def lenient_number(c: Column, kind=MONEY) -> Column:
    """Text to a number of ``kind`` (money or "int"); NULL when blank or junk."""
    if kind == "int":
        return integer_or_null(c)
    return money_or_null(c)


def blank_zero_money(c: Column) -> Column:
    """Blank gives 0, money text its value, anything else NULL (junk)."""
    return F.when(is_blank(c), F.lit(0).cast(MONEY)).otherwise(money_or_null(c))


def blank_zero_integer(c: Column) -> Column:
    return F.when(is_blank(c), F.lit(0)).otherwise(integer_or_null(c))


def platform_key(c: Column) -> Column:
    """Platform compared without regard to case or outer white space."""
    return F.lower(strip_ws(blank_as_empty(c)))
