"""Landing-zone operators: one row per fetched page with its raw response body.

A fetch is classified by the first rule that applies:

- ``malformed``: the body is not valid JSON;
- ``failed``: no HTTP status, or a status outside 200-299;
- ``no_data``: no ``data`` object whose ``products`` member is an array;
- ``empty``: that array has no elements;
- ``ok``: otherwise.

``ok`` and ``empty`` fetches are *valid*. Validity, product count and the
products themselves come from one strict parse of the body into a variant, whose
elements are written back as JSON texts of the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.json_fields import parsed_body, products_array
from marketlens.schema import FETCH_KEY, PAGE_KEY

VALID_STATUSES = ("ok", "empty")


def distinct_fetches(responses: DataFrame) -> DataFrame:
    """Drop stored-twice copies; rows equal on the fetch key are copies."""
    return responses.dropDuplicates(list(FETCH_KEY))


def latest_pages(responses: DataFrame, extra=("landed_at",)) -> DataFrame:
    """The current version of every page: the fetch with the greatest fetched_at
    (then greatest run_id). A later failed fetch still replaces a good one.

    A partial ``max`` over a struct led by fetched_at keeps one candidate per
    page inside each task before the shuffle.
    """
    carried = ["fetched_at", "run_id", "status_code", "error", "body", *extra]
    latest = F.max(F.struct(*[F.col(c) for c in carried])).alias("l")
    return responses.groupBy(*PAGE_KEY).agg(latest).select(*PAGE_KEY, *[F.col(f"l.{c}").alias(c) for c in carried])


def with_status(fetches: DataFrame) -> DataFrame:
    """Add ``status``, ``product_count`` and the parsed ``_products`` array."""
    parsed = fetches.withColumn("_v", parsed_body(F.col("body")))
    parsed = parsed.withColumn("_products", products_array(F.col("_v")))
    code = F.col("status_code")
    status = (
        F.when(F.col("_v").isNull(), "malformed")
        .when(code.isNull() | (code < 200) | (code > 299), "failed")
        .when(F.col("_products").isNull(), "no_data")
        .when(F.size("_products") == 0, "empty")
        .otherwise("ok")
    )
    return (
        parsed.withColumn("status", status)
        .withColumn(
            "product_count",
            F.when(F.col("status").isin(*VALID_STATUSES), F.size("_products")).cast("int"),
        )
        .drop("_v")
    )


def is_valid(status_col: str = "status"):
    return F.col(status_col).isin(*VALID_STATUSES)


def fetch_statuses(responses: DataFrame) -> DataFrame:
    """Status and product count of every distinct fetch.

    Copies of a fetch are identical, so each row is classified where it is
    read and only the narrow result is deduplicated: bodies never cross the
    shuffle.
    """
    return with_status(responses).select(*FETCH_KEY, "status", "product_count").dropDuplicates(list(FETCH_KEY))


def latest_page_statuses(responses: DataFrame) -> DataFrame:
    """Status of every page's current version (greatest fetched_at, then run_id),
    found from the narrow per-fetch statuses rather than from the bodies."""
    latest = F.max(F.struct("fetched_at", "run_id", "status")).alias("l")
    return fetch_statuses(responses).groupBy(*PAGE_KEY).agg(latest).select(*PAGE_KEY, "l.fetched_at", "l.status")


def validate_landed_pages(responses: DataFrame) -> DataFrame:
    return fetch_statuses(responses)


def unnest_products(classified: DataFrame, keep=FETCH_KEY) -> DataFrame:
    """One row per product of each valid fetch: ``position`` (0-based) and ``doc``,
    the element as compact JSON text (null-valued keys kept).

    The elements parsed by :func:`with_status` are used if the rows still have them.
    """
    parsed = F.col("_products") if "_products" in classified.columns else products_array(parsed_body(F.col("body")))
    elements = classified.where(is_valid()).select(*keep, F.posexplode(parsed).alias("position", "element"))
    return elements.select(*keep, F.col("position").cast("int").alias("position"), F.to_json("element").alias("doc"))


def page_fetch_health(responses: DataFrame) -> DataFrame:
    """Fetch counts per market and UTC day, split by status."""
    classified = fetch_statuses(responses)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("ok", "empty", "no_data", "failed", "malformed")]
    return classified.groupBy("country", day.alias("day")).agg(F.count(F.lit(1)).alias("fetches"), *counts)


def run_completeness(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per load run: distinct fetches, pages, and pages whose latest fetch in the run is valid."""
    fetches = fetch_statuses(responses)
    fetch_counts = fetches.groupBy("run_id").agg(F.count(F.lit(1)).alias("fetches"))
    latest_in_run = (
        fetches.groupBy("run_id", *PAGE_KEY)
        .agg(F.max(F.struct("fetched_at", "status")).alias("l"))
        .select("run_id", F.col("l.status").alias("status"))
    )
    page_counts = (
        latest_in_run.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("pages"), F.count(F.when(is_valid(), 1)).alias("valid_pages"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        runs.select("run_id", "state", "finished_at")
        .join(fetch_counts, "run_id", "left")
        .join(page_counts, "run_id", "left")
        .select(
            "run_id",
            "state",
            "finished_at",
            F.coalesce("fetches", zero).alias("fetches"),
            F.coalesce("pages", zero).alias("pages"),
            F.coalesce("valid_pages", zero).alias("valid_pages"),
            (F.coalesce("pages", zero) - F.coalesce("valid_pages", zero)).alias("invalid_pages"),
        )
    )


LATENESS_BOUND = "INTERVAL 14 DAYS"


def hour_start(ts: str):
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def landing_delays(responses: DataFrame, lateness: str = LATENESS_BOUND) -> DataFrame:
    """Distinct fetches with their hour, delay between fetch and landing (seconds)
    and whether they landed beyond ``lateness`` after their hour closed."""
    fetches = responses.select(*FETCH_KEY, "landed_at").dropDuplicates(list(FETCH_KEY))
    window_start = hour_start("fetched_at")
    deadline = window_start + F.expr("INTERVAL 1 HOUR") + F.expr(lateness)
    return fetches.select(
        *FETCH_KEY,
        "landed_at",
        window_start.alias("window_start"),
        (F.unix_micros("landed_at") - F.unix_micros("fetched_at")).alias("_delay_us"),
        (F.col("landed_at") > deadline).alias("too_late"),
    )


def late_landed_fetches(responses: DataFrame, lateness: str = LATENESS_BOUND) -> DataFrame:
    """Fetches that landed later than ``lateness`` after their hour closed."""
    return landing_delays(responses, lateness).where("too_late").select(
        *FETCH_KEY,
        "landed_at",
        "window_start",
        (F.col("_delay_us") / 86_400_000_000).cast("double").alias("days_late"),
    )


def landing_delay_by_market(responses: DataFrame, lateness: str = LATENESS_BOUND) -> DataFrame:
    """Per market and UTC day of fetch: fetches, mean and longest delay to landing,
    and how many landed beyond the lateness bound."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    return (
        landing_delays(responses, lateness)
        .groupBy("country", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            (F.avg("_delay_us") / 1_000_000).cast("double").alias("mean_delay_seconds"),
            (F.max("_delay_us") / 1_000_000).cast("double").alias("max_delay_seconds"),
            F.count(F.when(F.col("too_late"), 1)).alias("too_late"),
        )
    )


def landing_delay_percentiles(responses: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Median and 95th percentile of the delay to landing per market and UTC day of fetch.

    The values are delays that occur, and their ranks are off by at most
    ``rank_error`` of the number of fetches.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    found = landing_delays(responses).groupBy("country", day.alias("day")).agg(
        F.count("*").alias("fetches"), F.percentile_approx("_delay_us", [0.5, 0.95], round(1 / rank_error)).alias("p")
    )
    median, high = (F.col("p")[i] / 1_000_000 for i in (0, 1))
    return found.select("country", "day", "fetches", median.alias("p50_seconds"), high.alias("p95_seconds"))
