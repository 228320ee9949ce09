"""Column expressions for cleaning typed-in text and numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.sources.tables import MONEY

# Unicode white space at either end of a string (Java regex with Unicode classes).
_OUTER_WS = r"(?U)^\s+|\s+$"
# Decimal notation: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Decimal notation whose value is a whole number: any fraction is all zeros.
_WHOLE = r"^[+-]?0*(\d+)(\.0*)?$"
INT_MAX = 2147483647
# Stands for every larger whole number. Stock is an int, so such a number exceeds any stock,
# and millions of them still add up within a bigint.
VERY_MANY = 10**12


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space (spaces, tabs, newlines, no-break spaces...) at both ends.

    Spark's ``trim`` removes only the ASCII space, so a tab-padded name would
    survive it.
    """
    return F.regexp_replace(_c(col), _OUTER_WS, "")


def is_blank(col: Column | str) -> Column:
    """True for null text and for text that is empty after :func:`strip_ws`."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def whole_number(col: Column | str, minimum: int = 1) -> Column:
    """Parse decimal text (outer white space ignored) whose value is a whole number.

    Returns a bigint when the text is plain decimal notation, its value is
    whole (``"3"``, ``" 12 "``, ``"2.0"``, ``"007"``) and at least
    ``minimum``; otherwise null (``"1.5"``, ``"-1"``, ``"abc"``, ``""``,
    null). Values above ``VERY_MANY`` come out as ``VERY_MANY``.
    """
    s = strip_ws(col)
    digits = F.regexp_extract(s, _WHOLE, 1)
    magnitude = F.when(F.length(digits) > 12, F.lit(VERY_MANY)).otherwise(digits.try_cast("bigint"))
    value = F.when(F.startswith(s, F.lit("-")), -magnitude).otherwise(magnitude)
    return F.when(s.rlike(_WHOLE) & (value >= minimum), value)


def decimal_text(col: Column | str) -> Column:
    """Parse decimal notation (outer white space ignored) to ``decimal(38,10)``; null otherwise, or when it is too large."""
    s = strip_ws(col)
    return F.when(s.rlike(_DECIMAL), s.try_cast("decimal(38,10)"))


def money(col: Column | str) -> Column:
    """Round a number to cents as ``decimal(18,2)`` (null when it does not fit)."""
    return _c(col).try_cast(MONEY)


def money_text(col: Column | str) -> Column:
    """Two-decimal text of an amount, e.g. ``4.5`` -> ``"4.50"``."""
    return money(col).cast("string")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it; for costly values like parsed JSON."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
