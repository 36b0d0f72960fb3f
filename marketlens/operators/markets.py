"""Market rules as a small dimension table joined to listings by country."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schema import MARKET_RULES

MARKETS_DDL = (
    "country STRING, currency_symbol STRING, default_currency STRING, "
    "required_prefix STRING, decimal_mark STRING"
)

# The three default markets: code, currency symbol, default currency,
# required title prefix, decimal mark.
DEFAULT_MARKETS = (
    ("US", "$", "USD", None, "."),
    ("BR", "R$", "BRL", "Apple iPhone", "."),
    ("CA", "$", None, None, "."),
)

# A markets table is one row per market code; beyond this many rows it is not
# broadcast but joined with a shuffle.
MAX_BROADCAST_MARKETS = 10_000


def default_markets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_MARKETS), MARKETS_DDL)


# Size checks already done, per DataFrame object and bound.
_CHECKED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check runs once per DataFrame object and bound.
    """
    known = _CHECKED.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if known[max_rows] else df


def market_rules(markets: DataFrame, max_rows: int = MAX_BROADCAST_MARKETS) -> DataFrame:
    small = bounded_broadcast(markets, max_rows) is not markets
    rules = markets.select("country", *MARKET_RULES)
    return F.broadcast(rules) if small else rules


def attach_market(df: DataFrame, markets: DataFrame, how: str = "inner") -> DataFrame:
    """Add the market rules of each row's country (exact match).

    ``how='inner'`` drops rows of unknown countries (see ``unknown_markets``),
    ``how='left'`` keeps them with NULL rules.
    """
    return df.join(market_rules(markets), on="country", how=how)


def unknown_markets(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Rows whose country has no markets row, counted per country."""
    known = market_rules(markets).select("country")
    return (
        df.join(known, on="country", how="left_anti")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
