"""Estimates stay within their stated error of the exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from marketlens.plans.archive import (
    approx_distinct_products_job,
    approx_frequent_products_job,
    approx_price_quantiles_job,
)
from marketlens.plans.raw_sql import PARSED_PRICES_SQL
from tests.conftest import dataset, duck

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", DATASETS)
def test_distinct_products_within_five_percent(spark, name):
    con = duck(dataset(name))
    exact = dict(
        con.sql(
            "SELECT country, count(DISTINCT json_extract_string(doc, '$.asin')) FROM product_archive GROUP BY 1"
        ).fetchall()
    )
    got = {r.country: r.products_estimate for r in approx_distinct_products_job(spark, dataset(name)).collect()}
    assert set(got) == set(exact)
    for country, value in exact.items():
        assert abs(got[country] - value) <= 0.05 * value, country


@pytest.mark.parametrize("name", DATASETS)
def test_frequent_products(spark, name):
    con = duck(dataset(name))
    shares = {
        (c, a): s
        for c, a, s in con.sql(
            """SELECT country, asin, n / sum(n) OVER (PARTITION BY country) FROM (
                 SELECT country, json_extract_string(doc, '$.asin') AS asin, count(*) AS n
                 FROM product_archive GROUP BY 1, 2)"""
        ).fetchall()
        if a is not None
    }
    got = {(r.country, r.asin): r.share_estimate for r in approx_frequent_products_job(spark, dataset(name)).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(got)
    for key, estimate in got.items():
        assert shares[key] >= 0.005
        assert abs(estimate - shares[key]) <= 0.1 * shares[key]


@pytest.mark.parametrize("name", DATASETS)
def test_price_quantiles_rank_error(spark, name):
    con = duck(dataset(name))
    values = {}
    for country, price in con.sql(f"SELECT country, price FROM ({PARSED_PRICES_SQL}) WHERE price > 0").fetchall():
        values.setdefault(country, []).append(float(price))
    got = {r.country: r for r in approx_price_quantiles_job(spark, dataset(name)).collect()}
    assert set(got) == set(values)
    for country, prices in values.items():
        prices.sort()
        n = len(prices)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[country][column]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == pytest.approx(value)]
            assert ranks, (country, column)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (country, column)
