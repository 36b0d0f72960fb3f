"""How prices move over time, and which prices are unlike the others."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import title_prefix
from marketlens.operators.archive import first_loads, utc_day
from marketlens.operators.markets import attach_market
from marketlens.operators.raw_products import field, money_columns
from marketlens.schema import MONEY
from marketlens.sources.tables import checkpointed

MONTH = "month"


def priced_observations(archive: DataFrame, markets: DataFrame) -> DataFrame:
    """(country, asin, loaded_at, price) of every archived document of a known market with an asin and a price above 0.

    Retried and doubled inserts count once, at their first load. Prices follow the decimal-comma rule.
    """
    loads = first_loads(archive, ("asin", "product_price")).where(field("asin").isNotNull())
    priced = attach_market(loads, markets).select(
        "country", field("asin").alias("asin"), "loaded_at", money_columns(True)[0].alias("price")
    )
    return priced.where("price > 0")


def monthly_price_change(obs: DataFrame) -> DataFrame:
    """Per market and month, the mean change of products' prices since the market's previous month with data.

    Only products seen in both months count, each with the same weight whatever its
    number of observations; the mean is geometric. A market's previous month is never
    before a product's own, so a look at each product's previous month is enough.
    """
    month = F.trunc(utc_day("loaded_at"), "month").alias(MONTH)
    products = obs.groupBy("country", "asin", month).agg(F.avg(F.col("price").cast("double")).alias("price"))
    by_product = Window.partitionBy("country", "asin").orderBy(MONTH)
    changes = products.select(
        "country", MONTH, F.lag(MONTH).over(by_product).alias("previous_month"),
        F.log(F.col("price") / F.lag("price").over(by_product)).alias("change"),
    )
    months = obs.select("country", month).distinct()
    months = months.withColumn("previous_month", F.lag(MONTH).over(Window.partitionBy("country").orderBy(MONTH)))
    return changes.join(months, ["country", MONTH, "previous_month"]).groupBy("country", MONTH, "previous_month").agg(
        F.count("*").alias("products"), F.exp(F.avg("change")).alias("price_change")
    )


def price_trend_per_product(obs: DataFrame) -> DataFrame:
    """The slope, per day, of the least-squares line through each product's prices in a market.

    Time counts from a product's first observation, so that observations seconds apart
    stay distinct. The sums behind the line are merged from all tasks. Products seen at one time only have
    no trend.
    """
    seen = obs.groupBy("asin", "country").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).where("first < last")
    day = (F.unix_micros("loaded_at") - F.unix_micros("first")) / 86_400_000_000
    return obs.join(seen, ["asin", "country"]).groupBy("asin", "country").agg(
        F.count("*").alias("observations"), F.regr_slope(F.col("price").cast("double"), day).alias("change_per_day")
    )


def suspicious_prices(enriched: DataFrame, limit: float = 5) -> DataFrame:
    """Listings whose price is further from their model's median than ``limit`` times the usual distance.

    A model is the title's prefix in one market, and the usual distance the median of
    all distances from the median price. Both medians are taken over counted prices
    instead of listings. Groups of one or two listings have none.
    """
    model = ["country", "title_prefix"]
    listings = enriched.where("price > 0 AND title IS NOT NULL").select(
        "country", title_prefix(F.col("title")).alias("title_prefix"), "product_id", "price"
    )
    prices = listings.groupBy(*model, "price").agg(F.count("*").alias("n"))

    def median(value: str, name: str):
        return F.round(F.percentile(value, 0.5, F.col("n")), 6).cast(MONEY).alias(name)

    medians = prices.groupBy(*model).agg(median("price", "median_price"), F.sum("n").alias("listings"))
    apart = prices.join(medians, model).withColumn("distance", F.abs(F.col("price") - F.col("median_price")))
    usual = apart.groupBy(*model).agg(median("distance", "usual_distance"))
    suspects = apart.join(usual, model).where(
        (F.col("listings") > 2) & (F.col("distance") > F.col("usual_distance") * F.lit(limit).cast("decimal(10,4)"))
    )
    return listings.join(suspects.select(*model, "price", "median_price", "usual_distance"), [*model, "price"]).select(
        *model, "product_id", "price", "median_price", "usual_distance"
    )


def purchasing_power(latest: DataFrame, base: str = "US") -> DataFrame:
    """How much of each market's money buys what one unit buys in ``base``, judged by products that markets share.

    ``latest`` has one row per (asin, country) with a price. Its logarithm is taken as the
    product's worth plus the market's level, fitted by least squares. Without the worths,
    which follow from the levels, one equation per market is left to solve. Markets that
    no chain of shared products links to ``base`` have no row.
    """
    priced = latest.where("price > 0").select("asin", F.struct("country", F.log(F.col("price").cast("double")).alias("log")).alias("p"))
    # One entry per market at most.
    products = checkpointed(priced.groupBy("asin").agg(F.sort_array(F.collect_list("p")).alias("listed")))
    mean = F.aggregate("listed.log", F.lit(0.0), lambda total, x: total + x) / F.size("listed")
    totals = products.select(F.explode("listed").alias("p"), mean.alias("mean"), F.size("listed").alias("markets")).groupBy("p.country").agg(
        F.count("*").alias("n"), F.count_if(F.col("markets") > 1).alias("shared"), F.sum(F.col("p.log") - F.col("mean")).alias("above")
    ).orderBy("country").collect()
    pairs = (
        products.groupBy(F.col("listed.country").alias("markets")).agg(F.count("*").alias("n"))
        .select("markets", (F.col("n") / F.size("markets")).alias("weight"), F.explode("markets").alias("a"))
        .select("a", F.explode("markets").alias("b"), "weight").groupBy("a", "b").agg(F.sum("weight").alias("weight")).collect()
    )
    place = {r.country: i for i, r in enumerate(totals)}
    equations = np.diag([float(r.n) for r in totals])
    for r in pairs:
        equations[place[r.a], place[r.b]] -= r.weight
    linked, new = set(), {place[base]} if base in place else set()
    while new:
        linked |= new
        new = {place[r.b] for r in pairs if place[r.a] in new} - linked
    others = sorted(linked - {place.get(base)})
    levels = dict.fromkeys(linked, 0.0)
    levels.update(zip(others, np.linalg.solve(equations[np.ix_(others, others)], [totals[i].above for i in others]).tolist()))
    return latest.sparkSession.createDataFrame(
        [(totals[i].country, math.exp(level), totals[i].shared) for i, level in levels.items()],
        "country string, units_per_us_dollar double, shared_products long",
    )
