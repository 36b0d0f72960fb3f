"""Raw products to typed warehouse rows, for all markets in one pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.markets import attach_market
from marketlens.operators.raw_products import (
    count_value,
    field,
    money_columns,
    star_rating,
    title_rule,
    with_fields,
)
from marketlens.schema import CLEAN_COLUMNS, names


def clean_columns(decimal_comma: bool = False) -> list:
    """Warehouse columns of rows carrying market rules and parsed ``_fields``."""
    price, original_price, min_offer_price = money_columns(decimal_comma)
    return [
        field("asin").alias("asin"),
        field("currency").alias("currency"),
        min_offer_price.alias("product_minimum_offer_price"),
        count_value(field("product_num_offers")).alias("product_num_offers"),
        count_value(field("product_num_ratings")).alias("product_num_ratings"),
        original_price.alias("product_original_price"),
        field("product_photo").alias("product_photo"),
        price.alias("product_price"),
        star_rating(field("product_star_rating")).alias("product_star_rating"),
        field("product_title").alias("product_title"),
        field("product_url").alias("product_url"),
        field("sales_volume").alias("sales_volume"),
        F.col("country"),
    ]


def clean_listings(products: DataFrame, markets: DataFrame, doc: str = "doc", decimal_comma: bool = False) -> DataFrame:
    """Typed warehouse rows from raw product documents.

    ``products`` has a ``country`` and a ``doc`` column. Rows of countries
    without a markets row are dropped (report them with
    ``markets.unknown_markets``); the market's title rule is applied; money,
    rating and counts are parsed; twelve product keys plus ``country`` are
    kept. Documents are parsed once, before a broadcast join with the markets,
    and one projection follows: no shuffle of the products.
    """
    parsed = with_fields(products.select("country", doc), doc).drop(doc)
    ruled = attach_market(parsed, markets)
    return ruled.where(title_rule(field("product_title"), F.col("required_prefix"))).select(
        *clean_columns(decimal_comma)
    )


def union_market_frames(frames: list[DataFrame], allow_missing_columns: bool = False) -> DataFrame:
    """UNION ALL by column name; one frame is returned as is, none is an error."""
    if not frames:
        raise ValueError("no listing sets to combine")
    if not allow_missing_columns:
        first = sorted(frames[0].columns)
        for other in frames[1:]:
            if sorted(other.columns) != first:
                raise ValueError(f"listing sets differ in columns: {first} vs {sorted(other.columns)}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing_columns), frames)


def split_by_market(clean: DataFrame, markets: list[str]) -> list[DataFrame]:
    return [clean.where(F.col("country") == m) for m in markets]


def preview_listings(clean: DataFrame, market: str = "US", n: int = 5) -> DataFrame:
    """First ``n`` rows of one market ordered by every column, NULLs first: repeatable."""
    order = [F.col(c).asc_nulls_first() for c in names(CLEAN_COLUMNS)]
    return clean.where(F.col("country") == market).orderBy(*order).limit(n)
