"""Search results from run to run, sales texts and title search, against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import currency, title_search
from marketlens.operators.listing_runs import listing_periods, result_order_change
from marketlens.operators.price_levels import price_trend_per_product

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def overlap(a, b):
    k = min(len(a), len(b))
    weights = [0.9**d for d in range(k)]
    return sum(w * len({*a[: d + 1]} & {*b[: d + 1]}) / (d + 1) for d, w in enumerate(weights)) / sum(weights)


def test_a_constant_price_has_no_trend(spark):
    rows = [("US", "A", T0 + dt.timedelta(days=d * 7.3), 999.9) for d in range(40)] + [("US", "B", T0, 1.0), ("US", "B", T0, 2.0)]
    obs = spark.createDataFrame(rows, "country string, asin string, loaded_at timestamp, price double")
    assert [tuple(r) for r in price_trend_per_product(obs).collect()] == [("A", "US", 40, 0.0)]


def test_sales_texts_give_units(spark):
    texts = {
        "300+ bought in past month": 300, "2K+ bought in past month": 2000, "Mais de 3 mil compras no mês passado": 3000,
        "4 MIL": 4000, "5 miles": 5, "6 k": 6, "über 70 Mal": 70, "many": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", currency.units_sold(F.col("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == texts


def test_revenue_leaves_out_prices_without_a_rate(spark):
    rows = [("US", "10 sold", 2.0, 2.0), ("US", "1K sold", 5.0, None), ("US", None, 1.0, 1.0), ("BR", "7", 0.0, 0.0)]
    priced = spark.createDataFrame(rows, "country string, sales_volume string, price double, usd double")
    assert {tuple(r) for r in currency.sales_estimate_by_market(priced).collect()} == {("US", 2, 1010, 20.0), ("BR", 1, 7, None)}


def test_titles_rank_as_in_plain_bm25(spark):
    chance = random.Random(5)
    words = ["apple", "iphone", "16", "case", "für", "fur", "pro", "Pro"]
    titles = [" - ".join(chance.choices(words, k=chance.randint(1, 9))) for _ in range(300)] + [None, "", "!!"]
    terms = ["iPhone  16", "IPHONE 16", "ｃａｓｅ für", "nothing", "pro pro", None, "--"]
    searches = spark.createDataFrame([(t, "products") for t in terms] + [("apple", "category")], "query string, endpoint string")
    found = title_search.search_term_titles(searches, spark.createDataFrame([(t,) for t in titles], "product_title string"))
    split = {tuple(t.lower().replace("-", " ").split()) for t in titles if t and t != "!!"}
    mean = sum(map(len, split)) / len(split)
    expected = set()
    for term in (["iphone", "16"], ["case", "für"], ["pro", "pro"]):
        scores = []
        for title in split:
            score = 0.0
            for word in set(term) & set(title):
                n, f = sum(word in t for t in split), title.count(word)
                score += math.log(1 + (len(split) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(title) / mean))
            if score:
                scores.append((-round(score, 6), " ".join(title)))
        expected |= {(" ".join(term), i + 1, title, -score) for i, (score, title) in enumerate(sorted(scores)[:10])}
    assert {tuple(r) for r in found.collect()} == expected
