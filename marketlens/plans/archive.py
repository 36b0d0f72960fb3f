"""Jobs over the raw product archive: deduplication, counts, history and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import archive as archive_ops
from marketlens.operators import currency, history, listing_runs, price_levels, product_sets
from marketlens.operators import pages as page_ops
from marketlens.operators.markets import attach_market
from marketlens.operators.raw_products import money_columns, parsed_distinct_rows
from marketlens.plans.common import Inputs, output_table, write_report
from marketlens.schema import ARCHIVE_DOC_KEY
from marketlens.sources.tables import checkpointed
from marketlens.sources.versioned import VersionedTable

DEDUP_COLUMNS = (*ARCHIVE_DOC_KEY, "loaded_at", "doc")
COMPACTED_FILE_BYTES = 1 << 29
SNAPSHOT_DDL = "asin STRING, country STRING, observed_at TIMESTAMP, product_title STRING, price DECIMAL(20,6), source STRING"


def archive_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive without retried and doubled inserts as a new table version and return it."""
    t = Inputs(spark, tables_dir)
    deduped = archive_ops.archive_dedup(t.product_archive).select(*DEDUP_COLUMNS)
    table = output_table(spark, tables_dir, "archive_dedup", "archive", partition_by=("country",))
    table.overwrite(deduped)
    return table.read().select(*DEDUP_COLUMNS)


def archive_load_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_ops.archive_load_counts(Inputs(spark, tables_dir).product_archive)


def daily_listing_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_ops.daily_listing_counts(Inputs(spark, tables_dir).product_archive)


def market_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_ops.market_coverage(Inputs(spark, tables_dir).product_archive)


def search_position_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_ops.search_position_drift(Inputs(spark, tables_dir).product_archive)


def approx_distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_ops.approx_distinct_products(Inputs(spark, tables_dir).product_archive)


def approx_frequent_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_ops.approx_frequent_products(Inputs(spark, tables_dir).product_archive)


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    parsed = parsed_distinct_rows(t.product_archive, fields=("product_price",))
    prices = attach_market(parsed, t.markets).select("country", money_columns()[0].alias("price"))
    return archive_ops.approx_price_quantiles(prices)


def _observations(t: Inputs) -> DataFrame:
    return history.observations(t.product_archive, t.markets)


def latest_listing_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_listing_per_product(_observations(Inputs(spark, tables_dir)))


def listing_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.listing_price_history(_observations(Inputs(spark, tables_dir)))


def price_drop_alerts_job(spark: SparkSession, tables_dir: str, threshold_pct: float = 10.0) -> DataFrame:
    return history.price_drop_alerts(_observations(Inputs(spark, tables_dir)), threshold_pct)


def upsert_listing_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing zone's newest product observations into the latest-per-product snapshot.

    Each run merges the archive's latest observations and then the landing
    zone's into the current version and commits the result as the next version.
    Merging the same input twice changes nothing.
    """
    t = Inputs(spark, tables_dir)
    snapshot = output_table(spark, tables_dir, "upsert_listing_snapshot", "snapshot")
    base = (
        history.latest_listing_per_product(_observations(t)).select(
            "asin",
            "country",
            F.col("loaded_at").alias("observed_at"),
            "product_title",
            "price",
            F.lit("archive").alias("source"),
        )
    )
    current = history.merge_snapshot(snapshot.read(SNAPSHOT_DDL), base) if snapshot.exists() else base
    # Stored-twice copies give identical observations, which the per-product
    # maximum absorbs, so the bodies need no deduplicating shuffle first.
    classified = page_ops.with_status(t.search_responses)
    updates = history.latest_landing_observations(page_ops.unnest_products(classified), t.markets)
    merged = history.merge_snapshot(current, updates)
    snapshot.overwrite(merged)
    return snapshot.read(SNAPSHOT_DDL)


def search_result_overlap_job(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Searches most of whose products another search returns as well."""
    return archive_ops.search_result_overlap(Inputs(spark, tables_dir).product_archive, min_share)


def price_by_model_in_one_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest dollar price per title prefix; prices without a currency or rate are counted in a report."""
    t = Inputs(spark, tables_dir)
    priced = currency.dollar_prices(history.latest_priced_listings(t.product_archive, t.markets), t.exchange_rates)
    priced = checkpointed(priced)
    write_report(spark, tables_dir, "price_by_model_in_one_currency", "not_converted", currency.not_converted(priced))
    return currency.min_dollar_price_by_title_prefix(priced)


def sales_estimate_by_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold in a month and their dollar value per market, from the products' sales texts."""
    t = Inputs(spark, tables_dir)
    latest = history.latest_priced_listings(t.product_archive, t.markets, extra=("sales_volume",))
    return currency.sales_estimate_by_market(currency.dollar_prices(latest, t.exchange_rates))


def monthly_price_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each market's price level moved from month to month."""
    t = Inputs(spark, tables_dir)
    return price_levels.monthly_price_change(checkpointed(price_levels.priced_observations(t.product_archive, t.markets)))


def price_trend_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each product's price rises or falls in a market."""
    t = Inputs(spark, tables_dir)
    return price_levels.price_trend_per_product(checkpointed(price_levels.priced_observations(t.product_archive, t.markets)))


def listing_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product was listed in a search."""
    return listing_runs.listing_periods(Inputs(spark, tables_dir).product_archive)


def result_order_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each search's result order stayed the same from run to run."""
    return listing_runs.result_order_change(Inputs(spark, tables_dir).product_archive)


def products_found_together_job(spark: SparkSession, tables_dir: str, min_share: float = 0.005) -> DataFrame:
    """Sets of products that result pages keep showing together."""
    return product_sets.products_found_together(Inputs(spark, tables_dir).product_archive, min_share)


def fewest_searches_plan_job(spark: SparkSession, tables_dir: str, coverage: float = 0.95) -> DataFrame:
    """Few saved searches that together still find nearly all products."""
    return product_sets.fewest_searches(Inputs(spark, tables_dir).product_archive, coverage)


def purchasing_power_by_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each market's money buys what one US dollar buys in the US."""
    t = Inputs(spark, tables_dir)
    return price_levels.purchasing_power(history.latest_priced_listings(t.product_archive, t.markets))


def retire_old_batches(archive: VersionedTable, store: VersionedTable, keep_days: int = 90) -> DataFrame:
    """Move batches older than ``keep_days`` that a later load of the same page has replaced to ``store``.

    ``archive`` is partitioned by ``month``, and only months that lose batches are
    rewritten. Age counts from the newest load. A batch leaves the archive only once
    the store holds it. If a run stops in between, the next one finds it there and removes
    it, without storing it twice. Returns the rows left.
    """
    rows = archive.read()
    page, batch = ["search_id", "country", "page"], ["search_id", "country", "page", "loaded_at", "run_id"]
    batches = checkpointed(rows.select(*batch, "month").distinct())
    newest = batches.groupBy(*page).agg(F.max(F.struct("loaded_at", "run_id")).alias("newest"))
    last = batches.agg(F.max(F.unix_micros("loaded_at"))).first()[0] or 0
    old = batches.where(F.unix_micros("loaded_at") < last - keep_days * 86_400_000_000)
    replaced = old.join(newest, page).where(F.struct("loaded_at", "run_id") < F.col("newest")).select(*batches.columns)
    if store.exists():
        stored = store.read().select(*batch).distinct()
        leaving, new = batches.join(stored, batch, "left_semi").union(replaced).distinct(), replaced.join(stored, batch, "left_anti")
    else:
        leaving = new = replaced
    leaving, new = checkpointed(leaving), checkpointed(new)
    months = [r.month for r in leaving.select("month").distinct().collect()]
    if months:
        touched = rows.where(F.col("month").isin(months))
        if not new.isEmpty():
            store.append(touched.join(new, [*batch, "month"], "left_semi"))
        archive.replace_partitions(touched.join(leaving, [*batch, "month"], "left_anti"), partitions=[(m,) for m in months])
    return archive.read()


def compacted_archive(archive: VersionedTable, file_bytes: int = COMPACTED_FILE_BYTES) -> DataFrame:
    """Rewrite an archive of many small appended batches into files of about ``file_bytes`` of documents and read it back.

    The old files serve readers until the new ones are complete.
    """
    rows = archive.read()
    size = rows.agg(F.sum(F.octet_length("doc"))).first()[0] or 0
    archive.overwrite(rows.repartition(-(-size // file_bytes) or 1))
    return archive.read()
