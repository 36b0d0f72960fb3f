"""Every job with an exact answer matches its reference SQL, run by DuckDB on the same tables.

Runs on the smallest scale, the middle scale and the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from marketlens.plans import archive, archive_sql, landing, landing_sql
from marketlens.plans import warehouse, warehouse_sql
from tests.conftest import assert_same_rows, dataset, duck, duck_rows, spark_rows

DATASETS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module")
def connections():
    return {name: duck(dataset(name)) for name in DATASETS}


@pytest.mark.parametrize("name", DATASETS)
def test_price_trends_match_reference_sql(spark, connections, name):
    """Slopes through observations seconds apart are large, so they are compared by their ratio."""
    found = {(r.asin, r.country): (r.observations, r.change_per_day) for r in archive.price_trend_per_product_job(spark, dataset(name)).collect()}
    rows = connections[name].sql(archive_sql.PRICE_TRENDS_SQL).fetchall()
    assert found == {(asin, country): (n, pytest.approx(slope, rel=1e-6, abs=1e-9)) for asin, country, n, slope in rows}


NUMERIC_CASES = [
    (warehouse.title_prefix_price_spread_job, warehouse_sql.TITLE_PREFIX_SPREAD_SQL),
    (warehouse.ratings_share_by_country_job, warehouse_sql.RATINGS_SHARE_SQL),
    (archive.price_drop_alerts_job, archive_sql.PRICE_DROPS_SQL),
    (landing.landing_delay_by_market_job, landing_sql.LANDING_DELAY_SQL),
]


@pytest.mark.parametrize("job, sql", NUMERIC_CASES, ids=[job.__name__ for job, _ in NUMERIC_CASES])
def test_numeric_reports_at_the_largest_scale(spark, job, sql):
    df = job(spark, dataset("sf0.1"))
    expected = duck_rows(duck(dataset("sf0.1")), sql, df.columns)
    assert_same_rows(spark_rows(df), expected, f"{job.__name__} on sf0.1")
