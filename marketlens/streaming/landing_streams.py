"""Incremental jobs over the landing zone, read as a stream in arrival order."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import pages as page_ops
from marketlens.operators.clean import clean_columns
from marketlens.operators.markets import market_rules
from marketlens.operators.raw_products import field, title_rule, with_fields
from marketlens.schema import CLEAN_COLUMNS, FETCH_KEY, PAGE_KEY, names
from marketlens.sources.versioned import VersionedTable
from marketlens.streaming.common import start, token

WINDOW_DDL = "country STRING, window_start TIMESTAMP, fetches BIGINT, valid BIGINT, invalid BIGINT"
FETCH_DDL = "search_id BIGINT, run_id BIGINT, country STRING, page INT, fetched_at TIMESTAMP, status STRING, day DATE"
LATE_DDL = (
    "search_id BIGINT, run_id BIGINT, country STRING, page INT, fetched_at TIMESTAMP, "
    "landed_at TIMESTAMP, window_start TIMESTAMP"
)
PAGE_ROWS_DDL = (
    "search_id BIGINT, page INT, fetched_at TIMESTAMP, run_id BIGINT, "
    "asin STRING, currency STRING, product_minimum_offer_price DECIMAL(20,6), product_num_offers BIGINT, "
    "product_num_ratings BIGINT, product_original_price DECIMAL(20,6), product_photo STRING, "
    "product_price DECIMAL(20,6), product_star_rating INT, product_title STRING, product_url STRING, "
    "sales_volume STRING, country STRING"
)


def fetch_day():
    """UTC date of ``fetched_at``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))


def new_fetches(batch: DataFrame, seen: VersionedTable) -> DataFrame:
    """The batch's fetches that ``seen`` does not hold yet, each once.

    Stored-twice copies may arrive at any distance from each other, so the keys
    are kept for good; files without any of the batch's days are skipped by their footers.
    """
    once = page_ops.distinct_fetches(batch).withColumn("day", fetch_day())
    days = [r.day for r in once.select("day").distinct().collect()]
    known = seen.read_or_empty(FETCH_DDL).where(F.col("day").isin(*days)).select(*FETCH_KEY)
    return page_ops.with_status(once.join(known, list(FETCH_KEY), "left_anti"))


def status_windows_handler(windows: VersionedTable, late: VersionedTable, seen: VersionedTable, lateness: _dt.timedelta):
    """Hourly counts per market; a fetch counts when it landed at most ``lateness``
    after its window closed, otherwise it goes to the late report.

    Each batch appends what it adds to each window's counts; :func:`window_counts`
    adds them up. The fetch keys are committed last: if a batch fails before,
    its rerun finds the same new fetches and skips what is already there.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = token(batch_id)
        if seen.has_token(tag):
            return
        deadline = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.lit(lateness)
        fetches = (
            new_fetches(batch, seen)
            .select(*FETCH_KEY, "landed_at", "status", "day", page_ops.hour_start("fetched_at").alias("window_start"))
            .withColumn("counted", F.col("landed_at") <= deadline)
            .cache()
        )
        late.append(fetches.where("NOT counted").select(*FETCH_KEY, "landed_at", "window_start"), token=tag)
        valid = F.count(F.when(page_ops.is_valid(), 1))
        added = fetches.where("counted").groupBy("country", "window_start").agg(
            F.count("*").alias("fetches"), valid.alias("valid"), (F.count("*") - valid).alias("invalid")
        )
        windows.append(added, token=tag)
        seen.append(fetches.select(*FETCH_KEY, "status", "day"), token=tag)
        fetches.unpersist()

    return handle


def window_counts(windows: VersionedTable) -> DataFrame:
    """Counts per market and hour over all batches so far."""
    parts = windows.read_or_empty(WINDOW_DDL)
    return parts.groupBy("country", "window_start").agg(*[F.sum(c).alias(c) for c in ("fetches", "valid", "invalid")])


def start_page_status_windows(
    stream: DataFrame,
    windows: VersionedTable,
    late: VersionedTable,
    seen: VersionedTable,
    checkpoint: str,
    lateness: _dt.timedelta = _dt.timedelta(days=14),
    available_now: bool = True,
):
    handler = status_windows_handler(windows, late, seen, lateness)
    return start(stream, handler, checkpoint, "page_status_windows", available_now)


def pages_to_warehouse_handler(
    markets: DataFrame,
    fetches: VersionedTable,
    page_rows: VersionedTable,
    archive: VersionedTable,
    quarantine: VersionedTable,
):
    """Append what each arriving fetch brings; :func:`warehouse_rows` picks every page's newest fetch.

    Per batch: invalid fetches go to the quarantine, the products of valid ones to
    the archive and, cleaned, to the page rows. The fetches themselves are
    committed last: if a batch fails before, its rerun finds the same new
    fetches and skips what is already there.
    """
    rules = market_rules(markets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = token(batch_id)
        if fetches.has_token(tag):
            return
        new = new_fetches(batch, fetches).cache()
        quarantine.append(new.where(~page_ops.is_valid()).select(*FETCH_KEY, "status"), token=tag)
        products = page_ops.unnest_products(new).cache()
        archive.append(products.select(*FETCH_KEY, "position", "doc"), token=tag)
        page_rows.append(page_listing_rows(products, rules), token=tag)
        fetches.append(new.select(*FETCH_KEY, "status", "day"), token=tag)
        products.unpersist()
        new.unpersist()

    return handle


def page_listing_rows(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleaned warehouse rows of unnested products, keeping their page identity."""
    ruled = with_fields(products.join(rules, "country"))
    kept = ruled.where(title_rule(field("product_title"), F.col("required_prefix")))
    return kept.select("search_id", "page", "fetched_at", "run_id", *clean_columns())


def start_pages_to_warehouse(
    stream: DataFrame,
    markets: DataFrame,
    fetches: VersionedTable,
    page_rows: VersionedTable,
    archive: VersionedTable,
    quarantine: VersionedTable,
    checkpoint: str,
    available_now: bool = True,
):
    handler = pages_to_warehouse_handler(markets, fetches, page_rows, archive, quarantine)
    return start(stream, handler, checkpoint, "pages_to_warehouse", available_now)


def warehouse_rows(page_rows: VersionedTable, fetches: VersionedTable) -> DataFrame:
    """The warehouse as it stands: the cleaned rows of every page's newest fetch.

    A page whose newest fetch is invalid has no rows.
    """
    newest = fetches.read_or_empty(FETCH_DDL).groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "run_id")).alias("n"))
    current = newest.select(*PAGE_KEY, "n.fetched_at", "n.run_id")
    rows = page_rows.read_or_empty(PAGE_ROWS_DDL)
    return rows.join(current, [*PAGE_KEY, "fetched_at", "run_id"], "left_semi").select(*names(CLEAN_COLUMNS))
