"""Shared fixtures: one local Spark session, DuckDB over the same tables, and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "markets",
    "searches",
    "load_runs",
    "search_responses",
    "product_archive",
    "warehouse_listings",
)
JSON_COLUMNS = {"doc", "line"}


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.marketlens.outputRoot", os.path.join(scratch, "out"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_output(spark):
    """Point job outputs at a new folder for one test."""
    previous = spark.conf.get("spark.marketlens.outputRoot")
    spark.conf.set("spark.marketlens.outputRoot", tempfile.mkdtemp(prefix="marketlens-out-"))
    yield spark.conf.get("spark.marketlens.outputRoot")
    spark.conf.set("spark.marketlens.outputRoot", previous)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            parsed = json.loads(value, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
            return json.dumps(parsed, sort_keys=True, ensure_ascii=False, default=lambda d: str(d.normalize()))
        except ValueError:
            return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted(value.asDict().items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], c) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        record = dict(zip(names, row))
        out[tuple(_norm(record[c], c) for c in columns)] += 1
    return out


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:5]
    extra = list((actual - expected).elements())[:5]
    raise AssertionError(
        f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected\n"
        f"  missing e.g. {missing}\n  unexpected e.g. {extra}"
    )
