"""Hand-made rows, and what the reports over them must say."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import archive, currency
from marketlens.operators.clean import union_market_frames
from marketlens.operators.data_tests import model_failures
from marketlens.operators.markets import default_markets
from marketlens.operators.pages import landing_delay_percentiles, unnest_products, with_status
from marketlens.operators.raw_products import count_value, field, star_rating, with_fields
from marketlens.plans.etl import reload_changes

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def test_json_numbers_are_read_whatever_their_notation(spark):
    docs = [{"n": "12345678.0", "r": "0.0005"}, {"n": "1e10", "r": "4.7"}, {"n": '"1e5"', "r": '"4,5"'}, {"n": '"12.9"', "r": "null"}]
    rows = [(i, '{"product_num_ratings": %(n)s, "product_star_rating": %(r)s}' % d) for i, d in enumerate(docs)]
    parsed = with_fields(spark.createDataFrame(rows, "i INT, doc STRING")).select(
        "i", count_value(field("product_num_ratings")).alias("n"), star_rating(field("product_star_rating")).alias("r")
    )
    assert [(r.n, r.r) for r in parsed.orderBy("i").collect()] == [(12345678, 0), (10**10, 4), (None, None), (12, None)]


def test_searches_that_share_few_products_are_not_compared_in_full(spark):
    # Any two of the first eleven searches share one of their ten products.
    found = {s: {f"{min(s, o)}-{max(s, o)}" for o in range(11) if o != s} for s in range(11)}
    found[11] = found[0]
    rows = [("US", s, a) for s, own in found.items() for a in own]
    products = spark.createDataFrame(rows, "country string, search_id long, asin string")
    pairs = archive.overlap_candidates(products, 0.5).collect()
    assert {(p.search_id, p.other_search_id, p.products) for p in pairs} == {(0, 11, 10), (11, 0, 10)}


def test_data_tests_count_rows_that_break_them(spark):
    enriched = spark.createDataFrame(
        [(None, "USD", 0.0, 9, "US"), ("t", None, 1.0, None, "AU"), ("t", "USD", None, 5, None)],
        "title STRING, currency STRING, price DOUBLE, star_rating INT, country STRING",
    )
    layers = {
        "int_produtos": enriched,
        "mts_avaliacoes_paises": spark.createDataFrame([("US",), ("US",), (None,), (None,)], "country STRING"),
        "mts_menor_preco_iphone": spark.createDataFrame([("a",), ("b",)], "title_prefix STRING"),
    }
    found = {(r.column_name, r.test): r.failures for r in model_failures(layers, default_markets(spark)).collect()}
    assert found == {
        ("title", "not_null"): 1, ("currency", "not_null"): 1, ("price", "positive"): 1, ("star_rating", "accepted_values"): 1,
        ("country", "relationships"): 1, ("country", "unique"): 2, ("title_prefix", "unique"): 0,
    }


def test_reload_changes_compare_lowest_prices(spark):
    schema = "asin STRING, country STRING, product_price FLOAT"
    before = [("same", "US", 5.0), ("same", "US", 9.0), ("gone", "US", 1.0), ("cheaper", "US", 3.0), ("none", "US", 0.0), (None, "US", 1.0)]
    after = [("same", "US", 5.0), ("new", "US", None), ("cheaper", "US", 2.0), ("none", "US", None), ("same", "BR", 5.0)]
    found = {(r.asin, r.country, r.change, r.price_before, r.price_after) for r in reload_changes(
        spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()}
    assert found == {
        ("gone", "US", "removed", 1.0, None), ("new", "US", "added", None, None),
        ("cheaper", "US", "repriced", 3.0, 2.0), ("same", "BR", "added", None, 5.0),
    }


def test_listing_sets_to_unite(spark):
    a, b = spark.createDataFrame([(1, "x")], "n INT, t STRING"), spark.createDataFrame([(2,)], "n INT")
    with pytest.raises(ValueError):
        union_market_frames([])
    with pytest.raises(ValueError):
        union_market_frames([a, b])
    united = union_market_frames([a, b], allow_missing_columns=True).orderBy("n").collect()
    assert [(r.n, r.t) for r in united] == [(1, "x"), (2, None)]
    assert union_market_frames([a]).select(F.col("t")).count() == 1
