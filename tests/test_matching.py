"""Title matching checked against brute force on whole tables."""

from __future__ import annotations

import itertools
import re
import unicodedata

import duckdb
import pytest

from marketlens.operators.identity import resolve_identities
from marketlens.operators.similarity import miss_probability
from marketlens.plans.matching import near_duplicate_titles_job, product_title_clusters_job
from tests.conftest import dataset

SPACES = re.compile(r"\s+")


def normalise(text):
    return SPACES.sub(" ", unicodedata.normalize("NFKC", text).lower()).strip()


def warehouse_titles(name):
    path = f"{dataset(name)}/warehouse_listings.parquet"
    return duckdb.sql(f"SELECT asin, product_title FROM read_parquet('{path}') WHERE product_title IS NOT NULL").fetchall()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_near_duplicates_against_all_pairs(spark, name):
    titles = sorted({normalise(t) for _, t in warehouse_titles(name)})
    words = {t: set(t.split(" ")) for t in titles}
    truth = {}
    for a, b in itertools.combinations(titles, 2):
        sim = len(words[a] & words[b]) / len(words[a] | words[b])
        if sim >= 0.85:
            truth[(a, b)] = sim
    found = {(r.title_a, r.title_b): r.similarity for r in near_duplicate_titles_job(spark, dataset(name)).collect()}
    assert all(a < b for a, b in found)
    for pair, sim in found.items():
        exact = len(words[pair[0]] & words[pair[1]]) / len(words[pair[0]] | words[pair[1]])
        assert sim == pytest.approx(exact) and sim >= 0.85
    assert truth, "the table should hold near-duplicate titles"
    assert miss_probability(0.85) < 0.001
    assert len(set(truth) & set(found)) >= 0.95 * len(truth)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_title_clusters_against_union_find(spark, name):
    rows = warehouse_titles(name)
    find = _components([(asin, "t:" + normalise(title)) for asin, title in rows])
    members = {}
    for asin, _ in rows:
        members.setdefault(find(asin), set()).add(asin)
    expected = {}
    for group in members.values():
        label = min(group)
        for asin in group:
            expected[asin] = (label, len(group))
    got = {r.asin: (r.cluster_id, r.cluster_size) for r in product_title_clusters_job(spark, dataset(name)).collect()}
    assert got == expected


def test_identities_link_one_model_across_languages(spark):
    # Made-up listings of one phone model in two markets, plus an accessory for it.
    listings = spark.createDataFrame(
        [
            ("A1", "US", "Apple iPhone 15 Pro, 256GB, Black Titanium - Unlocked"),
            ("B7", "DE", "APPLE IPHONE 15 Pro (256 GB) – Titan Schwarz"),
            ("C3", "BR", "Capa para iPhone 15 Pro Anti-impacto"),
            ("D4", "US", "Apple iPhone 15, 128GB, Blue"),
        ],
        "asin STRING, country STRING, product_title STRING",
    )
    got = {r.asin: (r.model_id, r.model_key) for r in resolve_identities(listings).collect()}
    assert got["A1"] == got["B7"] == ("A1", "iphone-15-pro-256gb")
    assert got["C3"] == ("C3", None)  # no brand to tell it from other cases
    assert got["D4"] == ("D4", "iphone-15-128gb")


def test_identities_link_accessories_across_languages(spark):
    # Made-up accessory listings of one brand in three markets, and a different product.
    listings = spark.createDataFrame(
        [
            ("K1", "US", "Korvo Screen Protector for iPhone 15 mini, 3 Pack"),
            ("K2", "MX", "Korvo Protector de pantalla iPhone 15 mini, 2 unidades"),
            ("K3", "DE", "Korvo Schutzglas für iPhone 15 mini, 3 Stück"),
            ("K4", "US", "Korvo Case for iPhone 15 mini"),
            ("K5", "FR", "Korvo Écouteurs sans fil Bluetooth"),
        ],
        "asin STRING, country STRING, product_title STRING",
    )
    got = {r.asin: (r.model_id, r.model_key) for r in resolve_identities(listings).collect()}
    assert got["K1"] == got["K2"] == got["K3"] == ("K1", "screen_protector-korvo-iphone-15-mini")
    assert got["K4"] == ("K4", "case-korvo-iphone-15-mini")
    assert got["K5"] == ("K5", None)


def test_identities_keep_different_products_apart(spark):
    # Made-up listings: a large and a small phone of a newer line, protectors in French, and two cables of one brand.
    listings = spark.createDataFrame(
        [
            ("P1", "US", "Apple iPhone 16 Pro, 1 TB, Black"), ("P2", "MX", "Apple iPhone 16 Pro (1024 GB) negro"),
            ("P3", "US", "Apple iPhone 16e 128GB"), ("P4", "US", "Apple iPhone 16 128GB"),
            ("V1", "FR", "Korvo Verre trempé pour iPhone 16 Pro"), ("V2", "US", "Korvo Screen Protector for iPhone 16 Pro"),
            ("V3", "FR", "Anso Verre trempé pour iPhone 16 Pro"),
            ("W1", "US", "Korvo USB-C Cable 2m"), ("W2", "US", "Korvo HDMI Cable 1m"),
        ],
        "asin STRING, country STRING, product_title STRING",
    )
    groups = {r.asin: r.model_id for r in resolve_identities(listings).collect()}
    assert groups == {"P1": "P1", "P2": "P1", "P3": "P3", "P4": "P4", "V1": "V1", "V2": "V1", "V3": "V3", "W1": "W1", "W2": "W2"}


def test_components_of_a_small_graph(spark):
    from marketlens.operators.graph import connected_components

    edges = spark.createDataFrame(
        [("A", "t1"), ("B", "t1"), ("C", "t2"), ("C", "t3"), ("D", "t3"), ("E", "t4"), ("F", None),
         ("G", "t5"), ("H", "t5"), ("H", "t6"), ("I", "t6"), ("I", "t7"), ("J", "t7")],
        "asin STRING, title STRING",
    )
    got = {r.asin: r.component for r in connected_components(edges, "asin", "title").collect()}
    assert got == {"A": "A", "B": "A", "C": "C", "D": "C", "E": "E", "F": "F",
                   "G": "G", "H": "G", "I": "G", "J": "G"}
    only_pair = spark.createDataFrame([("B", "t1"), ("A", "t1")], "asin STRING, title STRING")
    assert {r.asin: r.component for r in connected_components(only_pair, "asin", "title").collect()} == {
        "A": "A", "B": "A",
    }
