"""Sinks written twice and read back: replace versus append, partial rewrites, JSON Lines."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans.archive import compacted_archive
from marketlens.sources.fetch import land_pages, landing_table
from marketlens.sources.jsonlines import scan_product_lines, write_product_lines
from marketlens.sources.tables import read_table
from marketlens.sources.versioned import VersionedTable
from marketlens.sources.warehouse import write_partitioned_by_country
from tests.conftest import dataset, spark_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="marketlens-sink-")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_versioned_table_replace_append_and_tokens(spark, folder):
    table = VersionedTable(spark, os.path.join(folder, "t"), partition_by=("country",))
    a = spark.createDataFrame([(1, "US"), (2, "BR")], "x INT, country STRING")
    b = spark.createDataFrame([(3, "US")], "x INT, country STRING")
    table.overwrite(a)
    table.overwrite(b)
    assert rows(table.read(), "x", "country") == [(3, "US")]
    table.append(a, token="batch-1")
    table.append(a, token="batch-1")
    assert rows(table.read(), "x") == [(1,), (2,), (3,)]
    assert rows(table.read("x INT, country STRING"), "x", "country") == [(1, "US"), (2, "BR"), (3, "US")]


def test_failed_replace_leaves_previous_version(spark, folder):
    table = VersionedTable(spark, os.path.join(folder, "t"))
    table.overwrite(spark.createDataFrame([(1,)], "x INT"))
    broken = spark.createDataFrame([(2,)], "x INT").select(
        F.when(F.col("x") == 2, F.raise_error(F.lit("write failed on purpose"))).alias("x")
    )
    with pytest.raises(Exception):
        table.overwrite(broken)
    assert rows(table.read(), "x") == [(1,)]
    table.overwrite(spark.createDataFrame([(5,)], "x INT"))
    assert rows(table.read(), "x") == [(5,)]


def test_partitioned_export_replaces_only_written_countries(spark, folder):
    target = os.path.join(folder, "export")
    first = spark.createDataFrame([(1, "US"), (2, "BR"), (3, None)], "x INT, country STRING")
    back = write_partitioned_by_country(spark, first, target)
    assert {(r.x, r.country) for r in back.collect()} == {(1, "US"), (2, "BR"), (3, None)}
    second = spark.createDataFrame([(10, "US")], "x INT, country STRING")
    back = write_partitioned_by_country(spark, second, target)
    got = {(r.x, r.country) for r in back.collect()}
    assert got == {(10, "US"), (2, "BR"), (3, None)}


def test_json_lines_round_trip_keeps_nulls_and_differing_keys(spark, folder):
    # Made-up product objects with differing keys and a null value.
    lines = spark.createDataFrame(
        [("US", json.dumps({"x": 1, "t": "ü"})), ("US", json.dumps({"y": 2, "z": None})), ("BR", json.dumps({"x": 5}))],
        "country STRING, line STRING",
    )
    target = os.path.join(folder, "lines")
    write_product_lines(lines, target)
    raw = VersionedTable(spark, target, ("country",), fmt="text").read().where("country = 'US'").collect()
    assert sorted((json.loads(r.value) for r in raw), key=str) == sorted([{"x": 1, "t": "ü"}, {"y": 2, "z": None}], key=str)
    scanned = scan_product_lines(spark, target)
    assert set(scanned.columns) == {"x", "t", "y", "z", "country"}
    assert scanned.count() == 3
    write_product_lines(lines.where("country = 'US'").limit(1), target)
    counts = {r.country: r["count"] for r in scan_product_lines(spark, target).groupBy("country").count().collect()}
    assert counts == {"US": 1, "BR": 1}


def test_landed_pages_round_trip(spark, folder):
    # Made-up fetch results: one answered page and one timed out.
    fetched = spark.createDataFrame(
        [(1, "US", 1, 200, None, "{}"), (1, "US", 2, None, "Read timed out.", "{}")],
        "search_id BIGINT, country STRING, page INT, status_code INT, error STRING, body STRING",
    )
    root = os.path.join(folder, "landing")
    land_pages(fetched, root, "produtos")
    again = land_pages(fetched.where("page = 1").withColumn("search_id", F.lit(2)), root, "produtos")
    assert rows(again, "search_id", "page") == [(2, 1)]
    back = landing_table(spark, root).read()
    assert rows(back, "dataset", "search_id", "page", "status_code") == [
        ("produtos", 1, 1, 200), ("produtos", 1, 2, None), ("produtos", 2, 1, 200),
    ]


def test_compaction_keeps_rows_and_tokens(spark, folder):
    from marketlens.sources.versioned import compact

    table = VersionedTable(spark, os.path.join(folder, "t"), partition_by=("country",))
    for i in range(5):
        table.append(spark.createDataFrame([(i, "US" if i % 2 else "BR")], "x INT, country STRING"), token=f"b{i}")
    table.replace_partitions(spark.createDataFrame([(9, "BR")], "x INT, country STRING"))
    before = rows(table.read(), "x", "country")
    assert compact(table, max_folders=3)
    assert len(table.layout()) == 1
    assert rows(table.read(), "x", "country") == before == [(1, "US"), (3, "US"), (9, "BR")]
    assert table.append(spark.createDataFrame([(7, "US")], "x INT, country STRING"), token="b1") is None
    assert not compact(table, max_folders=3)


def test_compaction_leaves_fewer_files_with_the_same_rows(spark, folder):
    documents = read_table(spark, dataset("odd"), "product_archive")
    archive = VersionedTable(spark, os.path.join(folder, "archive"))
    for batch in range(3):
        archive.append(documents.where(F.pmod("page", F.lit(3)) == batch).repartition(4))
    before = len(archive.read().inputFiles())
    compacted = compacted_archive(archive, file_bytes=1 << 20)
    assert 1 < len(compacted.inputFiles()) < before
    assert spark_rows(compacted) == spark_rows(documents)
