"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
behave the same with ANSI mode on or off (every conversion uses a ``try_`` form).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are summed exactly in this decimal type, then turned into double, so a
# revenue figure does not depend on partitioning or summation order.
PRICE_DECIMAL = "decimal(22,10)"
# With this type for units the product still has room for all ten decimals.
UNITS_DECIMAL = "decimal(15,0)"

# \z is the very end; $ would also match before a final line break.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_PADDED_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
_SHORT_DIGITS = r"^[0-9]{1,9}\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing whitespace of a text column."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def quantity_text(c) -> Column:
    """A quantity as text: integers as their digits, text unchanged."""
    return _col(c).cast("string")


def parse_quantity(c) -> Column:
    """Text quantity to a 32-bit integer.

    Blanks are trimmed; then an optional sign, digits and an optional fraction
    are accepted and the fraction is truncated toward zero. Anything else, or a
    value outside the 32-bit range, is null.
    """
    given = _col(c).cast("string")
    text = strip_blanks(given)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    # most quantities are plain digits, which need no trimming or cutting
    return F.when(given.rlike(_SHORT_DIGITS), given.try_cast("int")).when(text.rlike(_DECIMAL_TEXT), whole.try_cast("int")).cast("int")


def parse_strict_int(c, type_name: str = "int") -> Column:
    """Plain digits with an optional sign, in range; null otherwise."""
    text = _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name)).cast(type_name)


def parse_padded_int(c, type_name: str = "int") -> Column:
    """Like ``parse_strict_int`` but allowing surrounding blanks."""
    text = _col(c)
    return F.when(text.rlike(_PADDED_INTEGER_TEXT), text.try_cast(type_name)).cast(type_name)


def parse_iso_date(c) -> Column:
    """A yyyy-MM-dd date that exists in the calendar; null otherwise."""
    text = _col(c)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def exact_price(c) -> Column:
    return _col(c).cast(PRICE_DECIMAL)


def line_revenue_exact(quantity, price) -> Column:
    """Quantity times price in exact decimal; null if either is null."""
    return _col(quantity).cast(UNITS_DECIMAL) * exact_price(price)


def line_revenue(quantity, price) -> Column:
    """Quantity times price as double; no discount, tax or rounding."""
    return line_revenue_exact(quantity, price).cast("double")


def revenue_sum(exact_terms) -> Column:
    """Exact sum of decimal revenue terms, returned as double (null if none)."""
    return F.sum(_col(exact_terms)).cast("double")


def calendar_year(c) -> Column:
    return F.year(_col(c)).cast("int")


def month_number(c) -> Column:
    return F.month(_col(c)).cast("int")


def month_name(c) -> Column:
    """Full English month name ('January')."""
    return F.date_format(_col(c), "MMMM")


def order_month(c) -> Column:
    """Month of a date, or of text that holds one, as the number yyyymm; else null."""
    day = _col(c).try_cast("date")
    return (F.year(day) * 100 + F.month(day)).cast("int")
