"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from marketlens.plans import landing, warehouse
from tests.conftest import dataset


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(text: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\([^)]*\)", text)


def test_enrichment_does_not_shuffle(spark):
    text = plan(warehouse.enrich_listings_job(spark, dataset("sf0.001")))
    assert shuffles(text) == []
    assert "EvalPython" not in text


def test_reports_aggregate_before_the_shuffle(spark):
    text = plan(warehouse.min_price_by_title_prefix_job(spark, dataset("sf0.001")))
    assert "partial_min" in text
    text = plan(warehouse.ratings_by_country_job(spark, dataset("sf0.001")))
    assert "partial_sum" in text
    assert "ReadSchema: struct<product_num_ratings:float,country:string>" in text


def test_top_k_is_limited_inside_tasks(spark):
    text = plan(warehouse.price_gap_leaders_job(spark, dataset("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_fetch_deduplication_does_not_move_bodies(spark):
    text = plan(landing.validate_landed_pages_job(spark, dataset("sf0.001")))
    for exchange in re.findall(r"Exchange hashpartitioning.*", text):
        assert "body" not in exchange
    assert "first(body" not in text
