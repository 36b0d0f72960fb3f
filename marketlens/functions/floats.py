"""Reading 32-bit float money and counts back as decimals.

The warehouse stores money as FLOAT, so 28.38 is held as 28.3799991... A float
is read as the shortest decimal numeral that converts back to the same float
(28.38, 4.285). This is done without relying on the JVM's float printing: the
value is rounded to k decimal places for growing k, and the first rounding that
maps back to the same float wins. The search is a fixed CASE expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schema import MONEY

_WIDE = "decimal(38,12)"


def _first_equal(candidates: list[Column], value: Column, exact: Column) -> Column:
    return F.coalesce(*[F.when(c.cast("float") == value, c) for c in candidates], exact)


def float_to_decimal(value: Column, type_: str = MONEY) -> Column:
    exact = value.cast("double").try_cast(_WIDE)
    # Numerals of up to 6 digits all have floats of their own, and 9 digits tell all floats apart.
    large = [F.format_string(f"%.{n}e", value.cast("double")).try_cast(_WIDE) for n in (5, 6, 7, 8)]
    common = [F.round(exact, n) for n in range(0, 11)]
    # Below 2^24 every whole number has a float of its own, so only larger ones can be shortened to tens and more.
    return F.when(F.abs(value) >= 1 << 24, _first_equal(large, value, exact)).otherwise(
        _first_equal(common, value, exact)
    ).try_cast(type_)


def float_to_long(value: Column) -> Column:
    """A stored float count as an integer (truncated; NULL stays NULL)."""
    return value.try_cast("bigint")


def round_half_up(value: Column, places: int = 2, type_: str = MONEY) -> Column:
    """Decimal rounding with halves away from zero, kept at the money type."""
    return F.round(value, places).cast(type_)
