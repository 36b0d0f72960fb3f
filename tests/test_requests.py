"""Page requests from saved searches, and the chain from searches to reports."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from marketlens.operators.markets import default_markets
from marketlens.operators.requests import build_page_requests, rejected_searches, unknown_market_codes
from marketlens.plans.etl import LoadTables, searches_to_reports
from marketlens.sources.fetch import fetch_search_pages
from marketlens.sources.landing import scan_response_files

SEARCHES = "search_id BIGINT, dataset STRING, endpoint STRING, query STRING, pages INT, markets ARRAY<STRING>"


def searches(spark):
    # Made-up saved searches, clean and dirty.
    return spark.createDataFrame(
        [
            (1, "lamps", "products", "desk lamp", 2, None),
            (2, "garden", "category", "7301", 1, ["BR", "BR", "AU"]),
            (3, "x", "Products", "desk lamp", 1, None),
            (4, "x", "deals", "desk lamp", 1, None),
            (5, "x", None, "desk lamp", 1, None),
            (6, "x", "products", " desk  lamp ", 0, ["US"]),
            (7, "x", "products", "desk lamp", None, ["US"]),
            (8, "x", "products", "desk lamp", -1, ["US"]),
        ],
        SEARCHES,
    )


def test_requests_expand_markets_and_pages(spark):
    got = {
        (r.search_id, r.country, r.page): dict(r.params)
        for r in build_page_requests(searches(spark), default_markets(spark)).collect()
    }
    assert sorted(got) == [(1, "BR", 1), (1, "BR", 2), (1, "CA", 1), (1, "CA", 2), (1, "US", 1), (1, "US", 2), (2, "BR", 1)]
    assert got[(1, "BR", 2)] == {
        "query": "desk lamp", "page": "2", "country": "BR", "sort_by": "RELEVANCE",
        "product_condition": "ALL", "is_prime": "false", "deals_and_discounts": "NONE",
    }
    assert got[(2, "BR", 1)]["category_id"] == "7301" and "query" not in got[(2, "BR", 1)]


def test_rejections_are_reported(spark):
    rejected = {r.search_id: r.reason for r in rejected_searches(searches(spark)).collect()}
    assert rejected == {3: "endpoint", 4: "endpoint", 5: "endpoint", 6: "pages", 7: "pages", 8: "pages"}
    unknown = [(r.search_id, r.country) for r in unknown_market_codes(searches(spark), default_markets(spark)).collect()]
    assert unknown == [(2, "AU")]


def made_up_service(params):
    # A made-up search service: one product per page, page 2 always fails.
    if params["page"] == "2":
        return 503, "503 Server Error", "{}"
    product = {"asin": f"X{params['country']}", "product_title": "Apple iPhone 15", "product_price": "$10.00"}
    return 200, None, json.dumps({"data": {"products": [product]}})


def test_searches_to_reports(spark, fresh_output):
    scratch = tempfile.mkdtemp(prefix="marketlens-pipeline-")
    tables = LoadTables(spark, scratch, "pipeline")
    layers = searches_to_reports(
        spark, searches(spark).where("search_id = 1"), default_markets(spark),
        lambda requests: fetch_search_pages(requests, made_up_service),
        os.path.join(scratch, "landing"), "lamps", tables,
    )
    assert sorted(r.product_id for r in spark.table("int_produtos").collect()) == ["XBR", "XCA", "XUS"]
    assert [(r.title_prefix, float(r.min_price)) for r in layers["mts_menor_preco_iphone"].collect()] == [
        ("Apple iPhone 15", 10.0)
    ]
    reasons = {r.reason for r in tables.quarantine.read().collect()}
    assert reasons == {"failed"}


def test_response_files_are_read_whole(spark):
    root = tempfile.mkdtemp(prefix="marketlens-files-")
    # Made-up response files, one per market and page.
    for country, page in (("US", 1), ("BR", 2)):
        folder = os.path.join(root, f"country={country}", f"page={page}")
        os.makedirs(folder)
        with open(os.path.join(folder, "produtos.json"), "w", encoding="utf-8") as handle:
            json.dump({"data": {"products": [{"x": 1}, {"y": "ü"}]}}, handle, indent=4, ensure_ascii=False)
    rows = scan_response_files(spark, root).select("country", "page", "file_name", "body").collect()
    assert sorted((r.country, r.page, r.file_name) for r in rows) == [("BR", 2, "produtos.json"), ("US", 1, "produtos.json")]
    assert all(json.loads(r.body)["data"]["products"][1] == {"y": "ü"} for r in rows)
    assert scan_response_files(spark, root).select(F.col("body")).count() == 2


def test_many_small_response_files_are_read_by_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="marketlens-files-")
    # Made-up response files, some of them compressed.
    bodies = [f'{{\n"ü": {i}}}\r\n' for i in range(300)]
    for i, body in enumerate(bodies):
        with open(os.path.join(root, f"{i}.json"), "wb") as handle:
            handle.write(body.encode())
    with gzip.open(os.path.join(root, "packed.json.gz"), "wb") as handle:
        handle.write(bodies[0].encode())
    files = scan_response_files(spark, root)
    assert files.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(r.body for r in files.collect()) == sorted(bodies)
    assert [r.body for r in scan_response_files(spark, root, "*.json.gz").collect()] == bodies[:1]
