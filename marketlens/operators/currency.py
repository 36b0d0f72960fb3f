"""Prices of all markets in US dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import title_prefix


def rate_periods(rates: DataFrame) -> DataFrame:
    """(currency, usd_per_unit, day, until): each usable rate and the day its successor takes over (null: none)."""
    rate = F.col("usd_per_unit")
    usable = rates.where((rate > 0) & (rate < float("inf")) & ~F.isnan(rate))
    once = usable.groupBy("currency", "day").agg(F.min("usd_per_unit").alias("usd_per_unit"))
    return once.withColumn("until", F.lead("day").over(Window.partitionBy("currency").orderBy("day")))


def dollar_prices(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """``listings`` (product_title, price, currency, loaded_at) with ``usd``, null where there is no rate.

    Rates are looked up once per currency and day, not per listing.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    dated = listings.withColumn("listed", day)
    periods = rate_periods(rates).withColumnRenamed("currency", "rate_currency")
    needed = dated.select("currency", "listed").where("currency IS NOT NULL").distinct()
    since, until = (F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")) for c in ("day", "until"))
    found = needed.join(
        periods,
        (F.col("currency") == F.col("rate_currency")) & (F.col("listed") >= since)
        & (F.col("until").isNull() | (F.col("listed") < until)),
    ).select("currency", "listed", "usd_per_unit")
    usd = F.col("price").cast("double") * F.col("usd_per_unit")
    return dated.join(found, ["currency", "listed"], "left").withColumn("usd", usd).drop("listed", "usd_per_unit")


def units_sold(sales_volume: Column) -> Column:
    """The number that a sales text starts counting with: '2K+ bought in past month' is 2000, 'Mais de 3 mil compras' 3000."""
    number = r"(?i)([0-9]+)(k|[\s\p{Z}]+mil(?![\p{L}\p{M}\p{N}_]))?"
    thousand = F.when(F.regexp_extract(sales_volume, number, 2) == "", 1).otherwise(1000)
    return F.regexp_extract(sales_volume, number, 1).try_cast("long") * thousand


def sales_estimate_by_market(priced: DataFrame) -> DataFrame:
    """Units sold and revenue in dollars per market, over listings whose sales text holds a number.

    ``priced`` comes from :func:`dollar_prices` and has sales_volume. The revenue leaves out prices
    that are missing or can't be converted, and is null if none is left.
    """
    counted = priced.withColumn("units", units_sold(F.col("sales_volume"))).where("units IS NOT NULL")
    return counted.groupBy("country").agg(
        F.count("*").alias("products"), F.sum("units").alias("units"),
        F.sum(F.when(F.col("price") > 0, F.col("units") * F.col("usd"))).alias("revenue_usd"),
    )


def min_dollar_price_by_title_prefix(priced: DataFrame, length: int = 15) -> DataFrame:
    return priced.groupBy(title_prefix(F.col("product_title"), length).alias("title_prefix")).agg(
        F.min(F.when(F.col("price") > 0, F.col("usd"))).alias("min_price_usd")
    )


def not_converted(priced: DataFrame) -> DataFrame:
    """Prices above 0 that lack a currency or a rate, counted per market and currency."""
    return priced.where("price > 0 AND usd IS NULL").groupBy("country", "currency").agg(F.count("*").alias("prices"))
