"""Product model identity across markets and languages.

Listings of one phone model carry different asins per market and titles in
different languages ("Apple iPhone 15 Pro, 256GB" / "APPLE IPHONE 15 Pro
(256 GB) – Schwarz"). A *model key* is read from the normalised title with
regular expressions: line (iphone), generation, tier (pro max, pro, plus, mini,
...) and storage. Accessories are keyed by their kind, read from a multilingual
list of phrases, their brand (the title's first word) and the phone they fit. Asins
are then linked when they share a key, the same normalised title, or the same asin
in several markets, and each connected group is one model identity, labelled by
its smallest asin.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import normalise_title
from marketlens.operators.graph import connected_components

GENERATION = r"(\d{1,2}e?|se|xr|xs|x)"
MODEL = rf"\biphone\s*{GENERATION}\b"
TIER = rf"\biphone\s*{GENERATION}\s*(pro\s*max|pro|plus|max|mini)?\b"
STORAGE = r"\b(\d{1,4})\s*(gb|tb)\b"

# Kinds of accessories and the phrases that name them in the markets' languages
# (lower-case, after normalisation). A title that contains one is no phone; the
# first kind whose phrase it contains is its kind.
ACCESSORY_KINDS = (
    ("screen_protector", ("screen protector", "protector de pantalla", "protecteur d'écran", "protection d'écran",
                          "protetor de tela", "verre trempé", "tempered glass", "película", "pelicula", "schutzglas",
                          "panzerglas", "vidrio templado", "cristal templado", "vidro temperado", "pellicola")),
    ("case", ("case", "cover", "funda", "capa", "capinha", "coque", "hülle", "handyhülle", "custodia")),
    ("power_bank", ("power bank", "powerbank", "batería externa", "batterie externe", "carregador portátil")),
    ("charger", ("charger", "cargador", "carregador", "chargeur", "ladegerät", "caricatore")),
    ("cable", ("cable", "cabo", "kabel", "câble", "cavo")),
    ("adapter", ("adapter", "adaptador", "adaptateur")),
    ("earbuds", ("earbuds", "kopfhörer", "audífonos", "écouteurs", "fone de ouvido", "auriculares", "headphones")),
    ("smart_watch", ("smart watch", "smartwatch", "relógio inteligente", "reloj inteligente", "montre connectée")),
    ("speaker", ("speaker", "altavoz", "lautsprecher", "enceinte", "caixa de som")),
    ("stand", ("stand", "holder", "mount", "suporte", "soporte", "halterung", "ständer", "support")),
    ("strap", ("strap", "pulseira", "correa", "armband")),
    ("battery", ("battery", "bateria", "batería", "akku", "batterie")),
    ("lens", ("lens", "lente", "objektiv", "objectif")),
    ("wallet", ("wallet", "carteira", "cartera", "portefeuille")),
)


def _phrase(words) -> str:
    return r"\b(" + "|".join(re.escape(w) for w in words) + r")\b"


def accessory_kind(title):
    kind = F.lit(None).cast("string")
    for name, words in reversed(ACCESSORY_KINDS):
        kind = F.when(title.rlike(_phrase(words)), F.lit(name)).otherwise(kind)
    return kind


def model_key(title):
    """Identity key of a normalised title: 'iphone-15-pro-256gb' for a phone,
    'case-korvo-iphone-15-pro' (kind, brand, phone it fits) for an accessory.

    NULL when no phone is named, or when an accessory's title starts with its kind
    instead of a brand: kind and brand alone, or kind and phone, fit many products.
    """
    generation = F.nullif(F.regexp_extract(title, MODEL, 1), F.lit(""))
    tier = F.nullif(F.regexp_replace(F.regexp_extract(title, TIER, 2), r"\s+", ""), F.lit(""))
    size = F.nullif(F.concat(F.regexp_extract(title, STORAGE, 1), F.regexp_extract(title, STORAGE, 2)), F.lit(""))
    storage = F.when(size == "1024gb", "1tb").otherwise(size)
    kind = accessory_kind(title)
    every_phrase = [w for _, words in ACCESSORY_KINDS for w in words]
    brand = F.when(~title.rlike("^" + _phrase(every_phrase)), F.regexp_extract(title, r"^(\S+)", 1))
    phone = F.concat_ws("-", F.lit("iphone"), generation, tier, storage)
    fitted = F.concat_ws("-", kind, brand, F.lit("iphone"), generation, tier)
    return F.when(generation.isNotNull() & kind.isNull(), phone).when(generation.isNotNull() & brand.isNotNull(), fitted)


def listing_titles(warehouse: DataFrame, archive_products: DataFrame) -> DataFrame:
    """Distinct (asin, country, raw title) from the warehouse and the archived documents."""
    from_archive = archive_products.select(
        F.get_json_object("doc", "$.asin").alias("asin"),
        "country",
        F.get_json_object("doc", "$.product_title").alias("product_title"),
    )
    from_warehouse = warehouse.select("asin", "country", "product_title")
    return (
        from_warehouse.unionByName(from_archive)
        .where(F.col("asin").isNotNull() & F.col("product_title").isNotNull())
        .distinct()
    )


def resolve_identities(listings: DataFrame) -> DataFrame:
    """One row per (asin, country): its model identity, key and the size of its group."""
    raw_titles = listings.select("product_title").distinct()
    normalised = raw_titles.select("product_title", normalise_title(F.col("product_title")).alias("title"))
    keyed = listings.join(normalised, "product_title").withColumn("model_key", model_key(F.col("title")))
    edges = keyed.select("asin", F.concat(F.lit("t:"), "title").alias("link")).unionByName(
        keyed.where(F.col("model_key").isNotNull()).select("asin", F.concat(F.lit("k:"), "model_key").alias("link"))
    )
    components = connected_components(edges, "asin", "link")
    per_listing = keyed.groupBy("asin", "country").agg(
        F.max("model_key").alias("model_key"), F.count(F.lit(1)).alias("titles")
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_asins"))
    return (
        per_listing.join(components, "asin")
        .join(sizes, "component")
        .select("asin", "country", F.col("component").alias("model_id"), "model_key", "group_asins", "titles")
    )
