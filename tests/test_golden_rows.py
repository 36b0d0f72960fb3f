"""Nine hand-made listings whose cleaned, enriched and report values were worked out by hand.

The rows are made up for the test. They cover a missing price versus an
unreadable one, thousands dots kept, a wrong-case BR title, a NULL title, a
market without a default currency and a negative price gap.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators.clean import clean_listings
from marketlens.operators.markets import default_markets
from marketlens.operators.models import enrich_listings, stage_listings
from marketlens.operators.reports import min_price_by_title_prefix, ratings_by_country

FIELDS = (
    "asin", "country", "product_title", "product_price", "product_original_price",
    "product_minimum_offer_price", "currency", "product_star_rating", "product_num_ratings", "product_num_offers",
)
ROWS = [
    ("us1", "US", "Apple iPhone 15 128GB", "$699.00", "$799.00", "$650.50", "USD", "4.7", "1200", "3"),
    ("us2", "US", "Apple iPhone 15 Pro", "$1,099.99", None, None, None, "4.0", "300", "1"),
    ("us3", "US", "Apple iPhone 13 mini", None, "$599.00", "n/a", None, None, None, "0"),
    ("us4", "US", "Case", "$12.00", "$10.00", "$9.00", "USD", "3.9", "50", "2"),
    ("br1", "BR", "Apple iPhone 15 (128 GB)", "R$ 4.299,00", "R$ 7.299,00", "R$ 999,90", None, "4.8", "800", "5"),
    ("br2", "BR", "apple iphone 15 capa", "R$ 49,90", None, None, "BRL", "4.1", "9000", "1"),
    ("br3", "BR", None, "R$ 10,00", None, None, "BRL", "5.0", "7", "1"),
    ("ca1", "CA", "Apple iPhone 14 Plus", "$899.00", "n/a", "$880.00", None, "4.5", None, "2"),
    ("ca2", "CA", None, "see options", "$500.00", None, "CAD", "4,5", None, "1"),
]


def D(text):
    return None if text is None else Decimal(text)


@pytest.fixture(scope="module")
def products(spark):
    docs = []
    for row in ROWS:
        record = dict(zip(FIELDS, row))
        country = record.pop("country")
        docs.append((country, json.dumps(record)))
    return spark.createDataFrame(docs, "country STRING, doc STRING")


def _enriched(spark, products, decimal_comma=False):
    markets = default_markets(spark)
    cleaned = clean_listings(products, markets, decimal_comma=decimal_comma)
    return enrich_listings(stage_listings(cleaned), markets, money_is_float=False)


def test_enriched_rows(spark, products):
    rows = {r.product_id: r for r in _enriched(spark, products).collect()}
    assert set(rows) == {"us1", "us2", "us3", "us4", "br1", "ca1", "ca2"}
    expected = {
        "us1": ("USD", "650.50", "799", "699.00", "100.00", 4),
        "us2": ("USD", "0", "0", "1099.99", "0", 4),
        "us3": ("USD", "0", "599", "0", "599", None),
        "us4": ("USD", "9.00", "10", "12.00", "-2.00", 3),
        "br1": ("BRL", "99990.00", "7.299", "4.30", "3.00", 4),
        "ca1": (None, "880.00", None, "899.00", None, 4),
        "ca2": ("CAD", "0", "500", "0", None, None),
    }
    for pid, (currency, offer, original, price, gap, stars) in expected.items():
        r = rows[pid]
        assert r.currency == currency, pid
        assert r.min_offer_price == D(offer), pid
        assert r.original_price == D(original), pid
        assert r.price == D(price), pid
        assert r.price_gap == D(gap), pid
        assert r.star_rating == stars, pid


def test_reports(spark, products):
    enriched = _enriched(spark, products)
    totals = {r.country: r.total_ratings for r in ratings_by_country(enriched).collect()}
    assert totals == {"US": 1550, "BR": 800, "CA": None}
    mins = {r.title_prefix: r.min_price for r in min_price_by_title_prefix(enriched).collect()}
    assert mins == {
        "Apple iPhone 15": Decimal("4.30"),
        "Apple iPhone 14": Decimal("899.00"),
        "Apple iPhone 13": Decimal("0"),
        "Case": Decimal("12.00"),
        None: Decimal("0"),
    }


def test_decimal_comma_option(spark, products):
    enriched = _enriched(spark, products, decimal_comma=True)
    br1 = enriched.where(F.col("product_id") == "br1").first()
    assert (br1.price, br1.original_price, br1.min_offer_price, br1.price_gap) == (
        Decimal("4299.00"), Decimal("7299"), Decimal("999.90"), Decimal("3000.00"),
    )
    mins = {r.title_prefix: r.min_price for r in min_price_by_title_prefix(enriched).collect()}
    assert mins["Apple iPhone 15"] == Decimal("699.00")
