"""Operators on the raw product archive (one archived product document per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.json_fields import product_fields
from marketlens.schema import ARCHIVE_DOC_KEY
from marketlens.sources.tables import checkpointed


def asin_of(doc: str = "doc"):
    return product_fields(F.col(doc), ("asin",)).getField("asin")


def utc_day(ts: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def archive_dedup(archive: DataFrame) -> DataFrame:
    """One row per archived document (run, search, market, page, position):
    the earliest loaded_at and the doc of that load. Retried batches and
    stored-twice rows collapse; a partial ``min`` keeps one candidate per task."""
    first = F.min(F.struct("loaded_at", "doc")).alias("f")
    return archive.groupBy(*ARCHIVE_DOC_KEY).agg(first).select(*ARCHIVE_DOC_KEY, "f.loaded_at", "f.doc")


def first_loads(archive: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """The rows that :func:`archive_dedup` keeps, with the parsed ``fields`` of their documents as ``_fields``.

    Documents are parsed first, so that the shuffle moves only those fields.
    """
    parsed = archive.select(*ARCHIVE_DOC_KEY, F.struct("loaded_at", product_fields(F.col("doc"), fields).alias("_fields")).alias("load"))
    return parsed.groupBy(*ARCHIVE_DOC_KEY).agg(F.min("load").alias("load")).select(*ARCHIVE_DOC_KEY, "load.*")


def archive_load_counts(archive: DataFrame) -> DataFrame:
    return archive.groupBy("run_id", "country").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("search_id", "page", "loaded_at").alias("batches"),
    )


def daily_listing_counts(archive: DataFrame) -> DataFrame:
    return archive.groupBy("country", utc_day("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(asin_of()).alias("products"),
    )


def market_coverage(archive: DataFrame) -> DataFrame:
    return archive.groupBy("search_id", "country").agg(
        F.count_distinct(asin_of()).alias("products"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("page").alias("pages"),
        F.count(F.lit(1)).alias("documents"),
    )


def search_position_drift(archive: DataFrame) -> DataFrame:
    with_asin = archive.withColumn("asin", asin_of()).where(F.col("asin").isNotNull())
    return (
        with_asin.groupBy("search_id", "country", "asin")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.min(F.struct("page", "position")).alias("best"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select(
            "search_id",
            "country",
            "asin",
            "runs",
            F.col("best.page").alias("best_page"),
            F.col("best.position").alias("best_position"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def approx_distinct_products(archive: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per market (mergeable partial sketches)."""
    return archive.groupBy("country").agg(
        F.approx_count_distinct(asin_of(), rsd=relative_error).cast("double").alias("products_estimate")
    )


def approx_frequent_products(archive: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of a market's archived rows.

    Counts are exact: a partial count per (market, product) per task is already
    a compact summary, and exact shares leave no false positives. The
    per-market totals are tiny; adaptive execution turns their join into a
    broadcast once it has seen their actual size.
    """
    counted = archive.select("country", asin_of().alias("asin"))
    per_market = counted.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    per_product = counted.where(F.col("asin").isNotNull()).groupBy("country", "asin").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_product.join(per_market, "country")
        .select("country", "asin", (F.col("n") / F.col("rows")).cast("double").alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of positive prices per market; rank error about 1/accuracy."""
    q = F.percentile_approx(F.col("price"), [0.5, 0.9, 0.99], accuracy)
    return (
        prices.where(F.col("price") > 0)
        .groupBy("country")
        .agg(q.alias("q"))
        .select(
            "country",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def overlap_candidates(products: DataFrame, min_share: float) -> DataFrame:
    """Ordered pairs of searches that may share ``min_share`` of the first one's ``products`` (country, search_id, asin).

    To share m of its n products, another search must return at least k of the first
    one's n - m + k rarest, for any k up to m. Half of m is asked for here: products that
    all searches return are hardly matched, and few pairs pass by chance.
    """
    popularity = products.groupBy("country", "asin").agg(F.count("*").alias("searches"))
    search = Window.partitionBy("country", "search_id")
    needed = F.greatest(F.ceil(F.col("products") * min_share - 1e-9), F.lit(1))
    ranked = (
        products.join(popularity, ["country", "asin"])
        .withColumn("products", F.count("*").over(search))
        .withColumn("place", F.row_number().over(search.orderBy("searches", "asin")))
        .withColumn("enough", F.ceil(needed / 2))
    )
    rare = ranked.where(F.col("place") <= F.col("products") - needed + F.col("enough"))
    other = products.withColumnRenamed("search_id", "other_search_id")
    return (
        rare.join(other, ["country", "asin"]).where("search_id != other_search_id")
        .groupBy("country", "search_id", "other_search_id", "products", "enough").agg(F.count("*").alias("shared"))
        .where("shared >= enough").select("country", "search_id", "other_search_id", "products")
    )


def search_result_overlap(archive: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Ordered pairs of searches per market where the other one returns at least ``min_share`` of the first one's products."""
    products = checkpointed(
        archive.select("country", "search_id", asin_of().alias("asin"))
        .where("asin IS NOT NULL AND search_id IS NOT NULL").distinct()
    )
    pairs = overlap_candidates(products, min_share)
    other = products.withColumnRenamed("search_id", "other_search_id")
    common = pairs.join(products, ["country", "search_id"]).join(other, ["country", "other_search_id", "asin"])
    return (
        common.groupBy("country", "search_id", "other_search_id").agg(
            F.count("*").alias("common_products"), (F.count("*") / F.first("products")).alias("share")
        )
        .where(F.col("share") >= min_share)
    )
