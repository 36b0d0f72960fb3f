"""Reading numbers out of raw text, JVM-side.

A *plain decimal numeral* is an optional sign, digits and at most one dot,
nothing else (no spaces, no exponent, no thousands marks). Raw product fields
hold either JSON numbers or text; both arrive here as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schema import MONEY

PLAIN_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_plain_numeral(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_NUMERAL), F.lit(False))


def numeral_to_decimal(text: Column, type_: str = MONEY) -> Column:
    """Value of a plain numeral as a decimal; NULL for anything else or on overflow."""
    return F.when(is_plain_numeral(text), text.try_cast(type_))


def truncate_numeral(text: Column, type_: str = "bigint") -> Column:
    """Plain numeral truncated toward zero, done on the text so no rounding can creep in.

    '4.7' -> 4, '-0.5' -> 0, '.5' -> 0; other text, or an integer part that
    overflows the type, gives NULL.
    """
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.when(digits == "", F.lit(0).cast(type_)).otherwise(
        F.concat(sign, digits).try_cast(type_)
    )
    return F.when(is_plain_numeral(text), whole)
