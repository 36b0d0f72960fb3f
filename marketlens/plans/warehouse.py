"""Jobs over the warehouse table: model layers, reports, export and publication.

Each job reads ``warehouse_listings`` (and ``markets``) from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import models, price_levels, reports, title_search
from marketlens.operators.data_tests import model_failures
from marketlens.plans.common import Inputs, output_table
from marketlens.sources.tables import job_dir
from marketlens.sources.warehouse import publish_views, write_partitioned_by_country


def _staged(t: Inputs) -> DataFrame:
    return models.stage_listings(t.warehouse_listings)


def _enriched(t: Inputs) -> DataFrame:
    return models.enrich_listings(_staged(t), t.markets)


def stage_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(Inputs(spark, tables_dir))


def default_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return models.default_currency(_staged(t), t.markets)


def round_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.round_prices(_staged(Inputs(spark, tables_dir)))


def price_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_gap(_staged(Inputs(spark, tables_dir)))


def enrich_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(Inputs(spark, tables_dir))


def ratings_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ratings_by_country(_staged(Inputs(spark, tables_dir)))


def ratings_share_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ratings_share_by_country(_staged(Inputs(spark, tables_dir)))


def min_price_by_title_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest enriched price per first 15 characters of the title, over all markets.

    The price rule needs no market, so the markets join is left out here.
    """
    t = Inputs(spark, tables_dir)
    staged = _staged(t).withColumn("_default_currency", F.lit(None).cast("string"))
    enriched = staged.select(*models.enrich_columns())
    return reports.min_price_by_title_prefix(enriched)


def min_price_by_prefix_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.min_price_by_prefix_currency(_enriched(Inputs(spark, tables_dir)))


def min_price_by_prefix_case_insensitive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    staged = _staged(t).withColumn("_default_currency", F.lit(None).cast("string"))
    return reports.min_price_by_prefix_case_insensitive(staged.select(*models.enrich_columns()))


def title_prefix_price_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.title_prefix_price_spread(_enriched(Inputs(spark, tables_dir)))


def ratings_rank_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ratings_rank_per_country(_staged(Inputs(spark, tables_dir)))


def rating_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rating_distribution(_staged(Inputs(spark, tables_dir)))


def currency_mismatch_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return reports.currency_mismatch_report(_staged(t), t.markets)


def listing_repeat_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_repeat_counts(Inputs(spark, tables_dir).warehouse_listings)


def best_offer_per_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_offer_per_model(_enriched(Inputs(spark, tables_dir)))


def price_gap_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_gap_leaders(_enriched(Inputs(spark, tables_dir)))


def cross_market_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cross_market_prices(_enriched(Inputs(spark, tables_dir)))


def write_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a warehouse table with the given listings in one commit and read it back."""
    t = Inputs(spark, tables_dir)
    target = output_table(spark, tables_dir, "write_warehouse", "warehouse")
    target.overwrite(t.warehouse_listings)
    return target.read()


def export_enriched_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched layer partitioned by country and return what a reader of the folder sees."""
    t = Inputs(spark, tables_dir)
    folder = f"{job_dir(spark, tables_dir, 'export_enriched_by_country')}/enriched"
    return write_partitioned_by_country(spark, _enriched(t), folder)


def model_layers(spark: SparkSession, warehouse: DataFrame, markets: DataFrame, money_is_float: bool = True) -> dict[str, DataFrame]:
    """The four model layers over a warehouse table, by view name."""
    staged = models.stage_listings(warehouse)
    enriched = models.enrich_listings(staged, markets, money_is_float)
    if money_is_float:
        ratings = reports.ratings_by_country(staged)
    else:
        ratings = staged.groupBy("country").agg(F.sum(F.col("num_ratings").cast("bigint")).alias("total_ratings"))
    return {
        "stg_produtos": staged,
        "int_produtos": enriched,
        "mts_avaliacoes_paises": ratings,
        "mts_menor_preco_iphone": reports.min_price_by_title_prefix(enriched),
    }


def warehouse_model_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the staging, enriched and both report layers; return the enriched layer."""
    t = Inputs(spark, tables_dir)
    layers = model_layers(spark, t.warehouse_listings, t.markets)
    publish_views(spark, layers)
    return spark.table("int_produtos")


def publish_model_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the four model views and report how many rows each returns."""
    t = Inputs(spark, tables_dir)
    layers = model_layers(spark, t.warehouse_listings, t.markets)
    publish_views(spark, layers)
    counts = None
    for name in layers:
        one = spark.table(name).select(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def model_data_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the model views break each data test."""
    t = Inputs(spark, tables_dir)
    return model_failures(model_layers(spark, t.warehouse_listings, t.markets), t.markets)


def warehouse_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the enriched listings at every level of market, currency and star rating."""
    return reports.warehouse_totals(_enriched(Inputs(spark, tables_dir)))


def suspicious_prices_job(spark: SparkSession, tables_dir: str, limit: float = 5) -> DataFrame:
    """Listings whose price is far from what their model usually costs in the market."""
    return price_levels.suspicious_prices(_enriched(Inputs(spark, tables_dir)), limit)


def search_term_best_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten warehouse titles that match each saved search term best."""
    t = Inputs(spark, tables_dir)
    return title_search.search_term_titles(t.searches, t.warehouse_listings)
