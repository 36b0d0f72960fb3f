"""Money text to decimals.

Default rule (``parse_money``): a missing value is 0; otherwise every character
of the market's currency symbol, every U+0020 space and every comma is deleted
and the rest must be a plain numeral, else NULL. Commas are thousands marks
under this rule, so a comma-decimal text like ``R$ 999,90`` reads as 99990 and
``R$ 4.299,00`` as 4.299; no-break spaces are not deleted, so texts carrying
them give NULL.

Comma option (``parse_money_decimal_comma``): for markets that write a decimal
comma, also delete every white space character and every dot, then turn the
comma into a dot, so ``R$ 4.299,00`` reads as 4299.00.

The symbol is a column (it comes from the market row), so ``translate`` is
called through the SQL function, which takes column arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.numerals import numeral_to_decimal
from marketlens.schema import MONEY

# Markets that always use the comma rule under the comma option, whatever their decimal_mark says.
COMMA_MARKETS = ("BR",)


def _delete_chars(text: Column, chars: Column) -> Column:
    return F.call_function("translate", text, chars, F.lit(""))


def parse_money(text: Column, symbol: Column) -> Column:
    stripped = _delete_chars(text, F.concat(symbol, F.lit(" ,")))
    return F.when(text.isNull(), F.lit(0).cast(MONEY)).otherwise(numeral_to_decimal(stripped))


def parse_money_decimal_comma(text: Column, symbol: Column) -> Column:
    stripped = F.regexp_replace(_delete_chars(text, symbol), r"[\s\p{Z}.]", "")
    return F.when(text.isNull(), F.lit(0).cast(MONEY)).otherwise(
        numeral_to_decimal(F.regexp_replace(stripped, ",", "."))
    )


def uses_decimal_comma(country: Column, decimal_mark: Column, comma_markets=COMMA_MARKETS) -> Column:
    return F.coalesce(decimal_mark == ",", F.lit(False)) | country.isin(*comma_markets)


def parse_money_for_market(
    text: Column,
    symbol: Column,
    country: Column,
    decimal_mark: Column,
    decimal_comma: bool = False,
    comma_markets=COMMA_MARKETS,
) -> Column:
    """``parse_money``, or with ``decimal_comma`` the comma rule in comma markets."""
    if not decimal_comma:
        return parse_money(text, symbol)
    return F.when(
        uses_decimal_comma(country, decimal_mark, comma_markets),
        parse_money_decimal_comma(text, symbol),
    ).otherwise(parse_money(text, symbol))
