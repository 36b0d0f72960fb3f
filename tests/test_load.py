"""The load job: single run, interrupted and resumed runs, and refusal to load nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.operators import pages as page_ops
from marketlens.plans.archive import upsert_listing_snapshot_job
from marketlens.plans.common import Inputs
from marketlens.plans.etl import (
    ARCHIVE_DDL,
    LoadInterrupted,
    LoadTables,
    NoValidPages,
    run_load,
    run_restartable_load,
)
from marketlens.schema import CLEAN_COLUMNS, ddl
from tests.conftest import assert_same_rows, dataset, spark_rows


@pytest.fixture()
def inputs(spark, fresh_output):
    return Inputs(spark, dataset("sf0.01"))


def _previous_warehouse(spark, tables):
    # A made-up earlier warehouse, to check it survives unfinished loads.
    old = spark.createDataFrame([("old", "US")], "asin STRING, country STRING").select(
        *[F.lit(None).cast(t).alias(n) if n not in ("asin", "country") else F.col(n) for n, t in CLEAN_COLUMNS]
    )
    tables.warehouse.overwrite(old)


def test_interrupted_load_resumes_to_the_single_run_result(spark, inputs):
    once = run_load(spark, inputs.search_responses, inputs.markets, LoadTables(spark, inputs.tables_dir, "once"))
    expected = spark_rows(once)

    tables = LoadTables(spark, inputs.tables_dir, "resumed")
    _previous_warehouse(spark, tables)
    with pytest.raises(LoadInterrupted):
        run_restartable_load(spark, inputs.search_responses, inputs.markets, tables, max_batches=1)
    assert [r.asin for r in tables.warehouse.read(ddl(CLEAN_COLUMNS)).collect()] == ["old"]
    with pytest.raises(LoadInterrupted):
        run_restartable_load(spark, inputs.search_responses, inputs.markets, tables, max_batches=2)

    resumed = run_restartable_load(spark, inputs.search_responses, inputs.markets, tables)
    assert_same_rows(spark_rows(resumed), expected, "resumed load")

    archived = tables.archive.read(ARCHIVE_DDL)
    identity = ["search_id", "country", "page", "fetched_at", "position"]
    assert archived.groupBy(*identity).count().where("count > 1").count() == 0
    classified = page_ops.with_status(page_ops.latest_pages(inputs.search_responses))
    assert archived.count() == page_ops.unnest_products(classified).count()

    versions = (tables.archive.current_version(), tables.warehouse.current_version())
    again = run_restartable_load(spark, inputs.search_responses, inputs.markets, tables)
    assert (tables.archive.current_version(), tables.warehouse.current_version()) == versions
    assert_same_rows(spark_rows(again), expected, "restart after a finished load")


def test_load_without_valid_pages_keeps_the_warehouse(spark, inputs):
    failed_only = inputs.search_responses.where(F.col("status_code").isNull() | (F.col("status_code") >= 400))
    tables = LoadTables(spark, inputs.tables_dir, "nothing_valid")
    _previous_warehouse(spark, tables)
    with pytest.raises(NoValidPages):
        run_load(spark, failed_only, inputs.markets, tables)
    assert [r.asin for r in tables.warehouse.read(ddl(CLEAN_COLUMNS)).collect()] == ["old"]
    assert not tables.archive.exists()
    assert tables.quarantine.read().count() > 0


def test_quarantine_names_invalid_pages_and_unknown_markets(spark, inputs):
    tables = LoadTables(spark, inputs.tables_dir, "quarantine")
    run_load(spark, inputs.search_responses, inputs.markets, tables)
    quarantined = tables.quarantine.read()
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"malformed", "failed", "no_data", "unknown_market"}
    classified = page_ops.with_status(page_ops.latest_pages(inputs.search_responses))
    invalid = classified.where(~page_ops.is_valid()).count()
    assert quarantined.where(F.col("reason") != "unknown_market").count() == invalid > 0


def page(search, fetched_hour, products, status=200):
    # A made-up landed page with the given products.
    fetched = dt.datetime(2025, 3, 1, fetched_hour)
    body = json.dumps({"data": {"products": products}}) if status == 200 else "{}"
    return (search, 1, "US", 1, fetched, fetched, status, None, body)
