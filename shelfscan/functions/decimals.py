"""Money and points arrive as decimal text; these read it exactly.

Valid decimal text is an optional sign, digits, and optionally a point
followed by digits -- nothing else, so the empty string and text with spaces
are invalid.  ``\\z`` anchors at the very end (``$`` in Java regexes would also
accept a trailing newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Digits after the point that count in a sum.
FRACTION_PATTERN = r"\.([0-9]{1,27})"

# For statistics, where six places suffice.
_WORK_TYPE = "decimal(38,6)"


def is_decimal_text(c: Column) -> Column:
    """True for valid decimal text, False for other text, NULL for NULL."""
    return c.rlike(DECIMAL_TEXT_PATTERN)


def is_bad_decimal_text(c: Column) -> Column:
    """True when the value is present but is not valid decimal text."""
    return c.isNotNull() & ~c.rlike(DECIMAL_TEXT_PATTERN)


def decimal_or_null(c: Column) -> Column:
    """``decimal(38,6)`` of valid decimal text, else NULL."""
    return F.when(is_decimal_text(c), c.try_cast(_WORK_TYPE))


def money_parts(c: Column) -> tuple[Column, Column]:
    """Whole units and fraction of decimal text, both with its sign; NULL for NULL and invalid text.

    Summed apart, neither many digits before the point nor many after it are lost.
    """
    valid = F.when(is_decimal_text(c), c)
    digits = F.concat(F.when(valid.startswith("-"), "-").otherwise(""), F.lit("0."), F.regexp_extract(valid, FRACTION_PATTERN, 1), F.lit("0"))
    return F.substring_index(valid, ".", 1).try_cast("decimal(38,0)"), digits.cast("decimal(28,28)")


def money_total(whole: Column, fraction: Column) -> Column:
    """``decimal(38,2)``, rounded half up, of units and fractions as :func:`money_parts` gives them, or of sums of them."""
    units = whole + F.floor(fraction)
    rest = fraction - F.floor(fraction)
    # Half up means away from zero, so below zero the distance to the next whole number is rounded.
    total = F.when(units < 0, units + 1 - F.round(1 - rest, 2)).otherwise(units + F.round(rest, 2))
    return total.cast("decimal(38,2)")


def sum_money(c: Column) -> Column:
    """Sum of decimal text as ``decimal(38,2)``, rounded half up once at the end; NULL and invalid text are skipped."""
    whole, fraction = money_parts(c)
    return money_total(F.sum(whole), F.sum(fraction))
