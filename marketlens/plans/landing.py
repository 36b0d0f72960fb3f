"""Jobs over the landing zone (``search_responses``) and the saved searches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.json_fields import parsed_body, products_array
from marketlens.operators import pages as page_ops
from marketlens.operators import requests as request_ops
from marketlens.plans.common import Inputs, output_table, write_report
from marketlens.schema import PAGE_KEY
from marketlens.sources.jsonlines import scan_product_lines, write_product_lines
from marketlens.sources.tables import job_dir

ARCHIVE_DDL = (
    "run_id BIGINT, search_id BIGINT, country STRING, page INT, fetched_at TIMESTAMP, "
    "position INT, doc STRING, loaded_at TIMESTAMP"
)
ARCHIVE_COLUMNS = ("run_id", "search_id", "country", "page", "fetched_at", "position", "doc")


def build_page_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per search, market and page; rejected searches and unknown market codes are reported."""
    t = Inputs(spark, tables_dir)
    write_report(spark, tables_dir, "build_page_requests", "rejected_searches", request_ops.rejected_searches(t.searches))
    write_report(
        spark, tables_dir, "build_page_requests", "unknown_markets", request_ops.unknown_market_codes(t.searches, t.markets)
    )
    return request_ops.build_page_requests(t.searches, t.markets)


def land_latest_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every page, written partitioned by country and page.

    A rewrite replaces only the (country, page) partitions it writes (a new
    commit of the landed-pages table); the returned rows are read back.
    """
    t = Inputs(spark, tables_dir)
    cols = ["search_id", "country", "page", "run_id", "fetched_at", "status_code", "error", "body"]
    latest = page_ops.latest_pages(t.search_responses, extra=()).select(*cols)
    table = output_table(spark, tables_dir, "land_latest_pages", "pages", partition_by=("country", "page"))
    table.replace_partitions(latest)
    return table.read(latest.schema).select(*cols)


def validate_landed_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and product count of every distinct fetch; unusable fetches are quarantined."""
    t = Inputs(spark, tables_dir)
    # Written once, so that the bodies are parsed once for both results.
    classified = write_report(
        spark, tables_dir, "validate_landed_pages", "statuses", page_ops.validate_landed_pages(t.search_responses)
    ).read()
    write_report(spark, tables_dir, "validate_landed_pages", "quarantine", classified.where(~page_ops.is_valid()))
    return classified


def unnest_page_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw product per row for every valid distinct fetch, refetches included."""
    t = Inputs(spark, tables_dir)
    classified = page_ops.with_status(page_ops.distinct_fetches(t.search_responses))
    return page_ops.unnest_products(classified)


def _latest_valid_products(t: Inputs) -> DataFrame:
    classified = page_ops.with_status(page_ops.latest_pages(t.search_responses))
    return page_ops.unnest_products(classified)


def export_product_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of every market's valid latest pages written as JSON Lines, one folder per market.

    The products are staged once as Parquet, then the JSON Lines are written
    from the staged table and the returned rows read from it, so the bodies
    are parsed a single time.
    """
    t = Inputs(spark, tables_dir)
    lines = _latest_valid_products(t).select(*PAGE_KEY, "position", F.col("doc").alias("line"))
    staged = output_table(spark, tables_dir, "export_product_lines", "staged")
    staged.overwrite(lines)
    rows = staged.read()
    write_product_lines(rows, f"{job_dir(spark, tables_dir, 'export_product_lines')}/lines")
    return rows.select(*PAGE_KEY, "position", "line")


def scan_product_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the latest valid products as JSON Lines and read them back with inferred columns."""
    export_product_lines_job(spark, tables_dir)
    return scan_product_lines(spark, f"{job_dir(spark, tables_dir, 'export_product_lines')}/lines")


def archive_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the products of every valid distinct fetch to the raw archive and return the rows appended.

    Every appended batch carries the load time; earlier documents stay.
    """
    t = Inputs(spark, tables_dir)
    classified = page_ops.with_status(page_ops.distinct_fetches(t.search_responses))
    products = page_ops.unnest_products(classified)
    loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    archive = output_table(spark, tables_dir, "archive_products", "archive", partition_by=("country",))
    version = archive.append(products.select(*ARCHIVE_COLUMNS, F.lit(loaded_at).cast("timestamp").alias("loaded_at")))
    return archive.read_version(version, ARCHIVE_DDL).select(*ARCHIVE_COLUMNS)


def page_fetch_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.page_fetch_health(Inputs(spark, tables_dir).search_responses)


def run_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return page_ops.run_completeness(t.load_runs, t.search_responses)


def pages_to_refetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested pages that are missing from the landing zone or whose current version is not valid."""
    t = Inputs(spark, tables_dir)
    requests = request_ops.build_page_requests(t.searches, t.markets).select(*PAGE_KEY)
    current = page_ops.latest_page_statuses(t.search_responses).select(*PAGE_KEY, "status")
    reason = F.when(F.col("status").isNull(), "missing").when(~page_ops.is_valid(), "invalid")
    return (
        requests.join(current, list(PAGE_KEY), "left")
        .select(*PAGE_KEY, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def stale_landed_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages no current request asks for, with their latest fetch time."""
    t = Inputs(spark, tables_dir)
    requests = request_ops.build_page_requests(t.searches, t.markets).select(*PAGE_KEY)
    landed = t.search_responses.groupBy(*PAGE_KEY).agg(F.max("fetched_at").alias("latest_fetched_at"))
    return landed.join(requests, list(PAGE_KEY), "left_anti")



def late_landed_fetches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that reached the landing zone more than 14 days after their hour closed."""
    return page_ops.late_landed_fetches(Inputs(spark, tables_dir).search_responses)


def landing_delay_by_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between fetching and landing, per market and day."""
    return page_ops.landing_delay_by_market(Inputs(spark, tables_dir).search_responses)


def landing_delay_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of the landing delay per market and day."""
    return page_ops.landing_delay_percentiles(Inputs(spark, tables_dir).search_responses)


def response_file_products(files: DataFrame) -> DataFrame:
    """One row per product of saved response files (``search_id``, ``country``, ``page`` and the whole ``body``).

    Files without a readable product array give none; :func:`unreadable_files` lists them.
    """
    elements = files.select(*PAGE_KEY, F.posexplode(products_array(parsed_body(F.col("body")))).alias("position", "element"))
    return elements.select(*PAGE_KEY, F.col("position").cast("int").alias("position"), F.to_json("element").alias("doc"))


def unreadable_files(files: DataFrame) -> DataFrame:
    return files.where(products_array(parsed_body(F.col("body"))).isNull()).select(*PAGE_KEY, "file_path")
