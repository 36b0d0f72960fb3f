"""Warehouse model layers: staging, enrichment and their single-column rules.

The warehouse keeps money and counts as 32-bit floats. Enrichment reads each
float as the shortest decimal that maps back to it, then applies the rules in
one projection:

- currency: a NULL currency takes the market's default currency;
- price and min_offer_price: NULL becomes 0, else rounded to cents (halves away
  from zero);
- original_price: unchanged, NULL kept;
- price_gap: the original price when either price is 0, else original minus
  price rounded to cents. It reads the unrounded, un-defaulted price, so an
  unreadable price with a non-zero original gives price 0 and gap NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.floats import float_to_decimal, float_to_long, round_half_up
from marketlens.operators.markets import market_rules
from marketlens.schema import MONEY, STAGING_RENAMES


def stage_listings(warehouse: DataFrame) -> DataFrame:
    """The thirteen modelled columns under their staging names, types unchanged.

    Selecting a column the table lacks fails, as it should.
    """
    return warehouse.select(*[F.col(src).alias(dst) for src, dst in STAGING_RENAMES])


def zero_filled_cents(amount: Column) -> Column:
    return F.coalesce(round_half_up(amount), F.lit(0).cast(MONEY))


def gap(original: Column, price: Column) -> Column:
    return F.when((original == 0) | (price == 0), original).otherwise(round_half_up(original - price))


def with_default_currency(staged: DataFrame, markets: DataFrame) -> DataFrame:
    """Left join to the markets (broadcast); unknown countries keep their rows."""
    defaults = market_rules(markets).select("country", F.col("default_currency").alias("_default_currency"))
    return staged.join(defaults, on="country", how="left")


def default_currency(staged: DataFrame, markets: DataFrame) -> DataFrame:
    return with_default_currency(staged, markets).select(
        "product_id", "country", F.coalesce("currency", "_default_currency").alias("currency")
    )


def round_prices(staged: DataFrame) -> DataFrame:
    return staged.select(
        "product_id",
        "country",
        zero_filled_cents(float_to_decimal(F.col("price"))).alias("price"),
        zero_filled_cents(float_to_decimal(F.col("min_offer_price"))).alias("min_offer_price"),
        float_to_decimal(F.col("original_price")).alias("original_price"),
    )


def price_gap(staged: DataFrame) -> DataFrame:
    original = float_to_decimal(F.col("original_price"))
    price = float_to_decimal(F.col("price"))
    return staged.select(
        "product_id",
        "country",
        original.alias("original_price"),
        price.alias("price"),
        gap(original, price).cast(MONEY).alias("price_gap"),
    )


def enrich_columns(money_is_float: bool = True) -> list[Column]:
    """The fourteen enriched columns of a staged frame joined with ``_default_currency``."""
    if money_is_float:
        def read_money(c):
            return float_to_decimal(F.col(c))

        def read_count(c):
            return float_to_long(F.col(c))
    else:
        def read_money(c):
            return F.col(c).cast(MONEY)

        def read_count(c):
            return F.col(c).cast("bigint")

    price = read_money("price")
    original = read_money("original_price")
    return [
        F.col("product_id"),
        F.coalesce("currency", "_default_currency").alias("currency"),
        zero_filled_cents(read_money("min_offer_price")).alias("min_offer_price"),
        read_count("num_offers").alias("num_offers"),
        read_count("num_ratings").alias("num_ratings"),
        original.alias("original_price"),
        zero_filled_cents(price).alias("price"),
        gap(original, price).cast(MONEY).alias("price_gap"),
        F.col("title"),
        F.col("photo_url"),
        F.col("star_rating").cast("int").alias("star_rating"),
        F.col("product_url"),
        F.col("sales_volume"),
        F.col("country"),
    ]


def enrich_listings(staged: DataFrame, markets: DataFrame, money_is_float: bool = True) -> DataFrame:
    """Staged rows to the enriched layer. ``money_is_float=False`` for a warehouse
    loaded by this library, whose money is already decimal."""
    return with_default_currency(staged, markets).select(*enrich_columns(money_is_float))
