"""Jobs return the declared column names and types."""

from __future__ import annotations

import pytest

from marketlens.plans import etl, warehouse
from marketlens.schema import CLEAN_COLUMNS, ENRICHED_COLUMNS, STAGING_RENAMES
from tests.conftest import dataset


def layout(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


@pytest.mark.parametrize("job", [
                                 etl.archive_to_warehouse_rebuild_job])
def test_cleaned_layout(spark, job):
    assert layout(job(spark, dataset("sf0.001"))) == list(CLEAN_COLUMNS)


@pytest.mark.parametrize("job", [warehouse.enrich_listings_job, warehouse.warehouse_model_build_job,
                                 warehouse.export_enriched_by_country_job])
def test_enriched_layout(spark, job):
    assert layout(job(spark, dataset("sf0.001"))) == list(ENRICHED_COLUMNS)


def test_staged_layout_keeps_stored_types(spark):
    df = warehouse.stage_listings_job(spark, dataset("sf0.001"))
    assert [name for name, _ in layout(df)] == [staged for _, staged in STAGING_RENAMES]
    types = dict(layout(df))
    assert types["price"] == types["num_ratings"] == "float" and types["star_rating"] == "int"
