"""Product sets, search plans, purchasing power, retention and report history against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.archive import utc_day
from marketlens.operators.price_levels import purchasing_power
from marketlens.operators.product_sets import fewest_searches, products_found_together
from marketlens.plans import etl
from marketlens.plans.archive import retire_old_batches
from marketlens.plans.report_history import report_history
from marketlens.plans.warehouse import model_layers
from marketlens.sources.tables import read_table
from marketlens.sources.versioned import VersionedTable
from tests.conftest import dataset, spark_rows

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def test_purchasing_power_is_the_least_squares_fit(spark):
    chance = random.Random(3)
    rows = [(f"P{p}", c, chance.uniform(5, 900)) for p in range(40) for c in chance.sample(["US", "BR", "JP"], k=chance.randint(1, 3))]
    rows += [("Q", "JP", 8.0), ("Q", "IN", 4.0), ("R", "FR", 1.0), ("R", "DE", 1.0), ("P1", "DE", 0.0), ("P2", "FR", None)]
    found = {r.country: r for r in purchasing_power(spark.createDataFrame(rows, "asin string, country string, price double")).collect()}
    kept = [r for r in rows if r[2] and r[1] not in ("FR", "DE")]
    products, markets = sorted({r[0] for r in kept}), ["BR", "IN", "JP"]
    design = np.array([[r[0] == p for p in products] + [r[1] == m for m in markets] for r in kept], dtype=float)
    levels = np.linalg.lstsq(design, np.log([r[2] for r in kept]), rcond=None)[0][len(products):]
    assert {c: r.units_per_us_dollar for c, r in found.items()} == pytest.approx({"US": 1.0, **dict(zip(markets, map(math.exp, levels)))})
    for country, r in found.items():
        own = {a for a, c, _ in kept if c == country}
        assert r.shared_products == sum(any(a == b and c != country for b, c, _ in kept) for a in own)


def test_retired_batches_move_whole_and_once(spark, tmp_path):
    rows = read_table(spark, dataset("odd"), "product_archive").withColumn("month", F.date_format(utc_day("loaded_at"), "yyyyMM").cast("int"))
    archive, store = VersionedTable(spark, str(tmp_path / "archive"), ("month",)), VersionedTable(spark, str(tmp_path / "store"))
    archive.append(rows)
    before = spark_rows(rows)
    left = retire_old_batches(archive, store, keep_days=30)
    kept, moved = spark_rows(left.select(*rows.columns)), spark_rows(store.read().select(*rows.columns))
    assert moved and kept + moved == before
    newest = {}
    for r in rows.collect():
        page = (r.search_id, r.country, r.page)
        newest[page] = max(newest.get(page, (r.loaded_at, r.run_id)), (r.loaded_at, r.run_id))
    oldest = max(newest.values())[0] - dt.timedelta(days=30)
    at = {c: i for i, c in enumerate(rows.columns)}
    for found, stays in ((kept, True), (moved, False)):
        for r in found:
            own = (r[at["loaded_at"]], r[at["run_id"]])
            assert stays == (own[0] >= oldest or own == newest[r[at["search_id"]], r[at["country"]], r[at["page"]]])
    versions = archive.current_version(), store.current_version()
    retire_old_batches(archive, store, keep_days=30)
    assert (archive.current_version(), store.current_version()) == versions
    # A run that stopped after storing the batches and before removing them.
    again = VersionedTable(spark, str(tmp_path / "again"), ("month",))
    again.append(rows)
    assert spark_rows(retire_old_batches(again, store, keep_days=30).select(*rows.columns)) == kept
    assert store.current_version() == versions[1]


def test_report_history_equals_a_rebuild_at_each_month_end(spark):
    archive, markets = (read_table(spark, dataset("odd"), name) for name in ("product_archive", "markets"))
    month = F.trunc(utc_day("loaded_at"), "month")
    history = report_history(archive, markets).cache()
    months = sorted(r[0] for r in archive.select(month).distinct().collect())
    assert {r[0] for r in history.select("month").distinct().collect()} <= set(months)
    for end in (months[0], months[len(months) // 2], months[-1]):
        warehouse = etl._clean(etl.latest_archived_batches(archive.where(month <= F.lit(end))), markets)
        expected = etl.both_reports(model_layers(spark, warehouse, markets, money_is_float=False))
        assert spark_rows(history.where(F.col("month") == F.lit(end)).drop("month")) == spark_rows(expected)
