"""The load job: landing zone -> archive -> cleaned warehouse, and the model run after it.

Flow of one load:

1. keep each page's latest fetch (``latest_pages``), classify it, and stage
   the result once as a table partitioned by market, which every later step
   reads (market batches read only their partition);
2. quarantine invalid latest pages (with their status) and pages of
   countries without a markets row;
3. refuse to go on when no latest page is valid;
4. append every product of every valid latest page to the raw archive, before
   any cleaning or filtering;
5. clean the archived products of this load (market rules, title rule, money,
   rating and counts) and replace the warehouse table in one commit.

The archive append is the only place response bodies are parsed; the
warehouse is built from the rows just archived. Write errors propagate.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import pages as page_ops
from marketlens.operators.clean import clean_listings
from marketlens.operators.markets import market_rules
from marketlens.operators.raw_products import distinct_rows
from marketlens.operators.requests import build_page_requests
from marketlens.plans.common import Inputs, output_table
from marketlens.plans.warehouse import model_layers
from marketlens.schema import CLEAN_COLUMNS, ddl, names
from marketlens.sources.fetch import land_pages
from marketlens.sources.warehouse import publish_views

ARCHIVE_DDL = (
    "search_id BIGINT, run_id BIGINT, country STRING, page INT, fetched_at TIMESTAMP, "
    "position INT, doc STRING, loaded_at TIMESTAMP"
)
ARCHIVE_COLUMNS = ("search_id", "run_id", "country", "page", "fetched_at", "position", "doc")
PAGE_IDENTITY = ("search_id", "country", "page", "fetched_at")
LATEST_DDL = (
    "search_id BIGINT, country STRING, page INT, fetched_at TIMESTAMP, run_id BIGINT, status_code INT, "
    "error STRING, body STRING, status STRING, product_count INT"
)


class NoValidPages(RuntimeError):
    """Raised when a load finds no valid page; the warehouse is left as it was."""


class LoadInterrupted(RuntimeError):
    """Raised when a budgeted load stops before all pages are archived."""


class LoadTables:
    """Where one load keeps its staged pages, archive, quarantine and warehouse."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        self.latest = output_table(spark, tables_dir, job, "latest_pages", partition_by=("country",))
        self.archive = output_table(spark, tables_dir, job, "archive", partition_by=("country",))
        self.quarantine = output_table(spark, tables_dir, job, "quarantine")
        self.warehouse = output_table(spark, tables_dir, job, "warehouse")


def _now():
    return F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")


def classified_latest_pages(responses: DataFrame) -> DataFrame:
    return page_ops.with_status(page_ops.latest_pages(responses))


def stage_latest_pages(responses: DataFrame, tables: LoadTables) -> DataFrame:
    """Write every page's latest fetch with its status once and return the staged table."""
    columns = [f.split(" ")[0] for f in LATEST_DDL.split(", ")]
    tables.latest.overwrite(classified_latest_pages(responses).select(*columns))
    return tables.latest.read(LATEST_DDL)


def quarantined_pages(classified: DataFrame, markets: DataFrame) -> DataFrame:
    """Invalid latest pages with their status, and valid pages of unknown countries."""
    known = market_rules(markets).select("country", F.lit(True).alias("_known"))
    tagged = classified.join(known, "country", "left")
    reason = F.when(~page_ops.is_valid(), F.col("status")).when(F.col("_known").isNull(), F.lit("unknown_market"))
    return tagged.select("search_id", "run_id", "country", "page", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _require_valid_pages(classified: DataFrame) -> None:
    if classified.where(page_ops.is_valid()).limit(1).count() == 0:
        raise NoValidPages("no valid page in the landing zone; the warehouse is left unchanged")


def _digest(rows: DataFrame) -> str:
    """Changes when any row is added, removed or altered."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return "-".join(str(x) for x in rows.agg(F.count("*"), total).first())


def _archive_rows(products: DataFrame) -> DataFrame:
    return products.select(*ARCHIVE_COLUMNS, _now().alias("loaded_at"))


def _clean(archived: DataFrame, markets: DataFrame) -> DataFrame:
    return clean_listings(archived, markets).select(*names(CLEAN_COLUMNS))


def run_load(spark: SparkSession, responses: DataFrame, markets: DataFrame, tables: LoadTables) -> DataFrame:
    """One full load (steps 1-5 above); returns the new warehouse table."""
    classified = stage_latest_pages(responses, tables)
    tables.quarantine.overwrite(quarantined_pages(classified, markets))
    _require_valid_pages(classified)
    version = tables.archive.append(_archive_rows(page_ops.unnest_products(classified)))
    archived = tables.archive.read_version(version, ARCHIVE_DDL)
    tables.warehouse.overwrite(_clean(archived, markets))
    return tables.warehouse.read(ddl(CLEAN_COLUMNS))


def listings_etl_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return run_load(spark, t.search_responses, t.markets, LoadTables(spark, tables_dir, "listings_etl_run"))


def run_restartable_load(
    spark: SparkSession,
    responses: DataFrame,
    markets: DataFrame,
    tables: LoadTables,
    max_batches: int | None = None,
) -> DataFrame:
    """A load that can be stopped anywhere and started again with the same result.

    Progress is the archive itself: pages are archived one market at a time,
    each market's append committed on its own, and a restart archives only the
    valid latest pages whose (search, market, page, fetch time) is not in the
    archive yet. The warehouse is replaced only once every page is archived,
    so an unfinished load leaves the previous warehouse readable. It is replaced
    when the valid latest pages or the market rules differ from those it was
    built from; a restart after a finished load commits nothing new.

    ``max_batches`` bounds how many market batches one call archives; a call
    that stops early raises ``LoadInterrupted`` and the next call resumes.
    """
    classified = stage_latest_pages(responses, tables)
    tables.quarantine.overwrite(quarantined_pages(classified, markets))
    _require_valid_pages(classified)
    products = page_ops.unnest_products(classified)
    wanted = classified.where(page_ops.is_valid()).select(*PAGE_IDENTITY)

    # Valid pages without products have nothing to archive, so only pages with
    # products can be pending.
    with_products = classified.where(F.col("status") == "ok").select(*PAGE_IDENTITY)
    archived_pages = tables.archive.read_or_empty(ARCHIVE_DDL).select(*PAGE_IDENTITY).distinct()
    todo = with_products.join(archived_pages, list(PAGE_IDENTITY), "left_anti")
    batches = sorted(r.country for r in todo.select("country").distinct().collect())
    done = 0
    for country in batches:
        if max_batches is not None and done >= max_batches:
            raise LoadInterrupted(f"stopped after {done} of {len(batches)} market batches")
        pages = todo.where(F.col("country") == country)
        batch = products.where(F.col("country") == country).join(pages, list(PAGE_IDENTITY), "left_semi")
        tables.archive.append(_archive_rows(batch))
        done += 1

    digest = f"{_digest(wanted)}/{_digest(markets)}"
    if (tables.warehouse.last_token() or "").partition(":")[2] != digest:
        archived = tables.archive.read_or_empty(ARCHIVE_DDL).join(wanted, list(PAGE_IDENTITY), "left_semi")
        tables.warehouse.overwrite(_clean(archived, markets), token=f"{tables.warehouse.current_version()}:{digest}")
    return tables.warehouse.read(ddl(CLEAN_COLUMNS))


def listings_etl_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return run_restartable_load(spark, t.search_responses, t.markets, LoadTables(spark, tables_dir, "listings_etl_restart"))


def listings_refresh_end_to_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then build and publish the four model views over the new warehouse;
    returns the lowest price per title prefix. A failed load raises before any model runs."""
    t = Inputs(spark, tables_dir)
    warehouse = run_load(spark, t.search_responses, t.markets, LoadTables(spark, tables_dir, "listings_refresh"))
    layers = model_layers(spark, warehouse, t.markets, money_is_float=False)
    publish_views(spark, layers)
    return spark.table("mts_menor_preco_iphone")


def latest_archived_batches(archive: DataFrame) -> DataFrame:
    """Rows of each page's most recent archived batch (greatest loaded_at, then run_id), copies once."""
    page = ["search_id", "country", "page"]
    newest = archive.groupBy(*page).agg(F.max(F.struct("loaded_at", "run_id")).alias("b")).select(
        *page, F.col("b.loaded_at").alias("loaded_at"), F.col("b.run_id").alias("run_id")
    )
    return distinct_rows(archive.join(newest, [*page, "loaded_at", "run_id"], "left_semi"))


def archive_to_warehouse_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse from the raw archive, one overwrite, from each page's latest batch."""
    t = Inputs(spark, tables_dir)
    warehouse = output_table(spark, tables_dir, "archive_to_warehouse_rebuild", "warehouse")
    warehouse.overwrite(_clean(latest_archived_batches(t.product_archive), t.markets))
    return warehouse.read(ddl(CLEAN_COLUMNS))


def searches_to_reports(
    spark: SparkSession,
    searches: DataFrame,
    markets: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    landing_root: str,
    dataset: str,
    tables: LoadTables,
) -> dict[str, DataFrame]:
    """Searches to reports: build the page requests, have them answered, land the
    answers, load the warehouse and build the model layers (published as views).

    ``answer`` turns requests into fetched pages, as ``fetch_search_pages`` does with a
    transport. The answers are landed before anything reads them, so requests are
    sent once, and only they are loaded.
    """
    requests = build_page_requests(searches, markets)
    landed = land_pages(answer(requests).withColumn("run_id", F.lit(None).cast("bigint")), landing_root, dataset)
    warehouse = run_load(spark, landed.withColumn("landed_at", F.col("fetched_at")), markets, tables)
    layers = model_layers(spark, warehouse, markets, money_is_float=False)
    publish_views(spark, layers)
    return layers


def both_reports(layers: dict[str, DataFrame]) -> DataFrame:
    """The rows of both reports as (report, label, value)."""

    def rows(view: str, label: str, value: str) -> DataFrame:
        return layers[view].select(
            F.lit(value).alias("report"), F.col(label).alias("label"), F.col(value).cast("decimal(38,6)").alias("value")
        )

    return rows("mts_avaliacoes_paises", "country", "total_ratings").unionByName(
        rows("mts_menor_preco_iphone", "title_prefix", "min_price")
    )


def listing_prices(listings: DataFrame, name: str) -> DataFrame:
    """Lowest price above 0 per (asin, country), as a 32-bit float like the stored ones."""
    price = F.col("product_price").cast("float")
    return listings.where("asin IS NOT NULL").groupBy("asin", "country").agg(
        F.min(F.when((price > 0) & ~F.isnan(price), price)).alias(name)
    )


def reload_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products added, removed or repriced between two sets of listings."""
    old = listing_prices(before, "price_before").withColumn("was", F.lit(True))
    new = listing_prices(after, "price_after").withColumn("is", F.lit(True))
    change = (
        F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed")
        .when(~F.col("price_before").eqNullSafe(F.col("price_after")), "repriced")
    )
    return (
        old.join(new, ["asin", "country"], "full_outer").withColumn("change", change).where("change IS NOT NULL")
        .select("asin", "country", "change", "price_before", "price_after")
    )


def reload_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load of the landing zone would change in the warehouse; nothing is written."""
    t = Inputs(spark, tables_dir)
    fresh = _clean(page_ops.unnest_products(classified_latest_pages(t.search_responses)), t.markets)
    return reload_changes(t.warehouse_listings, fresh)
