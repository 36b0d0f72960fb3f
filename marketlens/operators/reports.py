"""Reports over the warehouse layers.

All groupings aggregate partially inside each task before the shuffle, so a
country or product holding a large share of the rows costs one small partial
row per task, not a hot reducer. Per-group rankings are done either on
pre-aggregated rows or with a row limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.floats import float_to_long
from marketlens.functions.text import case_accent_key, title_prefix
from marketlens.operators.markets import market_rules
from marketlens.schema import MONEY


def ratings_by_country(staged: DataFrame) -> DataFrame:
    """Sum of rating counts per country; NULL counts skipped, every row counts."""
    return staged.groupBy("country").agg(F.sum(float_to_long(F.col("num_ratings"))).alias("total_ratings"))


def ratings_share_by_country(staged: DataFrame) -> DataFrame:
    """Each country's share of all ratings. The share is taken over the per-country
    totals, one row per country, so the global window sees a handful of rows."""
    totals = ratings_by_country(staged)
    everything = F.sum("total_ratings").over(Window.partitionBy())
    return totals.select(
        "country", "total_ratings", (F.col("total_ratings") / everything).cast("double").alias("share")
    )


def min_price_by_title_prefix(enriched: DataFrame, length: int = 15) -> DataFrame:
    return enriched.groupBy(title_prefix(F.col("title"), length).alias("title_prefix")).agg(
        F.min("price").alias("min_price")
    )


def min_price_by_prefix_currency(enriched: DataFrame, length: int = 15) -> DataFrame:
    """Per (prefix, currency) the lowest price above zero; groups with only zeros give NULL."""
    return enriched.groupBy(title_prefix(F.col("title"), length).alias("title_prefix"), "currency").agg(
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("min_price")
    )


def min_price_by_prefix_case_insensitive(enriched: DataFrame, length: int = 15) -> DataFrame:
    """Prefixes equal up to case and accents form one group, labelled by its smallest member."""
    prefixed = enriched.select(title_prefix(F.col("title"), length).alias("p"), "price")
    return (
        prefixed.groupBy(case_accent_key(F.col("p")).alias("k"))
        .agg(F.min("p").alias("title_prefix"), F.min("price").alias("min_price"))
        .select("title_prefix", "min_price")
    )


def title_prefix_price_spread(enriched: DataFrame, length: int = 15) -> DataFrame:
    return enriched.groupBy(title_prefix(F.col("title"), length).alias("title_prefix"), "country").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def rating_distribution(staged: DataFrame) -> DataFrame:
    return staged.groupBy("country", "star_rating").agg(F.count(F.lit(1)).alias("listings"))


def currency_mismatch_report(staged: DataFrame, markets: DataFrame) -> DataFrame:
    defaults = market_rules(markets).where(F.col("default_currency").isNotNull())
    return (
        staged.where(F.col("currency").isNotNull())
        .join(defaults.select("country", "default_currency"), "country")
        .where(F.col("currency") != F.col("default_currency"))
        .groupBy("country", "currency")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def listing_repeat_counts(warehouse: DataFrame) -> DataFrame:
    """Products listed more than once per market, and how many of those rows are exact repeats."""
    per_row = warehouse.groupBy(*warehouse.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("asin", "country")
        .agg(F.sum("n").alias("appearances"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("appearances") > 1)
        .select("asin", "country", "appearances", (F.col("appearances") - F.col("distinct_rows")).alias("exact_repeats"))
    )


def best_offer_per_model(enriched: DataFrame, length: int = 15) -> DataFrame:
    """The listing holding each prefix's lowest price; ties by product_id, country, currency (NULL first).

    ``min`` over a struct orders by its fields in turn, so this is one partial
    aggregation rather than a window over each prefix.
    """
    best = F.min(
        F.struct(
            F.col("price").alias("price"),
            F.col("product_id").alias("product_id"),
            F.col("country").alias("country"),
            F.col("currency").alias("currency"),
        )
    )
    return (
        enriched.where(F.col("title").isNotNull())
        .groupBy(title_prefix(F.col("title"), length).alias("title_prefix"))
        .agg(best.alias("b"))
        .select("title_prefix", "b.product_id", "b.country", "b.currency", "b.price")
    )


def price_gap_leaders(enriched: DataFrame, top: int = 10) -> DataFrame:
    """Top products per market by their largest price gap.

    ``row_number() <= top`` lets Spark keep only the top rows per market inside
    each task before the shuffle, so a large market never lands whole in one task.
    """
    candidates = (
        enriched.where(F.col("price_gap").isNotNull())
        .groupBy("country", "product_id")
        .agg(F.max("price_gap").alias("price_gap"))
    )
    order = Window.partitionBy("country").orderBy(F.col("price_gap").desc(), F.col("product_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("country", F.col("rank").cast("int").alias("rank"), "product_id", "price_gap")
    )


def cross_market_prices(enriched: DataFrame) -> DataFrame:
    """Each product's lowest non-zero price per market, for products listed in two or more markets.

    The per-product window runs over rows already reduced to one per
    (product, market), so even the most listed product spans only a few rows.
    """
    per_market = enriched.groupBy("product_id", "country").agg(
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("min_price"),
        F.min("currency").alias("currency"),
    )
    markets = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return (
        per_market.withColumn("markets", markets)
        .where(F.col("markets") >= 2)
        .select("product_id", "country", "currency", F.col("min_price").cast(MONEY).alias("min_price"), "markets")
    )


def ratings_rank_per_country(staged: DataFrame) -> DataFrame:
    """Dense rank of every product within its market by its greatest rating count.

    A dense rank depends only on the distinct counts of the market, so the
    ranking window runs over distinct (country, count) values -- far fewer
    than products -- and the rank is joined back.
    """
    per_product = (
        staged.groupBy("country", F.col("product_id"))
        .agg(F.max(float_to_long(F.col("num_ratings"))).alias("num_ratings"))
        .where(F.col("num_ratings").isNotNull())
    )
    values = per_product.select("country", "num_ratings").distinct()
    ranked = values.withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy("country").orderBy(F.col("num_ratings").desc())).cast("int"),
    )
    return per_product.join(ranked, ["country", "num_ratings"]).select(
        "country", "product_id", "num_ratings", "rank"
    )


def warehouse_totals(enriched: DataFrame) -> DataFrame:
    """Listings, products and ratings at every level of market, currency and star rating.

    ``by_country``, ``by_currency`` and ``by_stars`` say which columns a row's level groups by;
    where one doesn't, that column is null. Listings are first counted per product, so that
    only those counts are multiplied by the eight levels.
    """
    levels = ("country", "currency", "star_rating")
    products = enriched.groupBy(*levels, "product_id").agg(F.count("*").alias("n"), F.sum("num_ratings").alias("ratings"))
    flags = ("by_country", "by_currency", "by_stars")
    return products.cube(*levels).agg(
        *[(F.grouping(level) == 0).alias(flag) for level, flag in zip(levels, flags)],
        F.sum("n").alias("listings"), F.count_distinct("product_id").alias("products"), F.sum("ratings").alias("total_ratings"),
    ).select(*flags, *levels, "listings", "products", "total_ratings")
