"""Jobs that match listings by title: near duplicates, title clusters, model identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import normalise_title
from marketlens.operators.graph import connected_components
from marketlens.operators.identity import listing_titles, resolve_identities
from marketlens.operators.similarity import near_duplicate_titles, normalised_titles
from marketlens.plans.common import Inputs


def near_duplicate_titles_job(spark: SparkSession, tables_dir: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of different normalised warehouse titles whose word sets have Jaccard >= threshold."""
    titles = normalised_titles(Inputs(spark, tables_dir).warehouse_listings)
    return near_duplicate_titles(titles, threshold)


def title_links(warehouse: DataFrame) -> DataFrame:
    """(asin, title) for every warehouse row with a title, the title normalised."""
    raw = warehouse.select("asin", "product_title").where(F.col("product_title").isNotNull()).distinct()
    texts = raw.select("product_title").distinct()
    normalised = texts.select("product_title", normalise_title(F.col("product_title")).alias("title"))
    return raw.join(normalised, "product_title").select("asin", "title")


def product_title_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products linked, directly or through others, by sharing a normalised title in any market."""
    links = title_links(Inputs(spark, tables_dir).warehouse_listings)
    components = connected_components(links, "asin", "title")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "asin", F.col("component").alias("cluster_id"), "cluster_size"
    )


def listing_identity_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model identity of every (asin, market) seen in the warehouse or the archive."""
    t = Inputs(spark, tables_dir)
    return resolve_identities(listing_titles(t.warehouse_listings, t.product_archive))
