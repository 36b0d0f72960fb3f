"""Near-identical titles by MinHash locality-sensitive hashing, all in the JVM.

Each normalised title is a set of words. ``bands * rows`` MinHash values are
computed with ``xxhash64`` over the words; titles agreeing on all ``rows``
values of some band become candidates. Candidates are deduplicated, then their
exact Jaccard index is computed and only pairs at or above the threshold are
kept, so no weak pair is ever reported. With the defaults (16 bands of 6), a
pair of similarity 0.85 is missed with probability below 0.1%, while a pair of
similarity 0.5 becomes a candidate only about a fifth of the time, which keeps
the candidate join close to the size of the answer.

A band bucket that grows large (many near-identical titles) is split by
adaptive execution's skew handling of the join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import normalise_title
from marketlens.sources.tables import checkpointed


def normalised_titles(titles: DataFrame, column: str = "product_title") -> DataFrame:
    """Distinct normalised titles (``title``) of the non-null raw titles in ``column``.

    Raw titles are deduplicated before the Python normalisation runs, so it
    sees each distinct text once.
    """
    raw = titles.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select(normalise_title(F.col("raw")).alias("title")).distinct()


def word_sets(titles: DataFrame) -> DataFrame:
    return titles.select("title", F.array_distinct(F.split(F.col("title"), " ")).alias("words"))


def minhash_bands(words: DataFrame, bands: int, rows: int) -> DataFrame:
    """(title, words, band, bucket) for every band of every title.

    The signature is one nested higher-order expression (hash function i is
    ``xxhash64(i, word)``), so the generated code stays small whatever the
    number of hash functions.
    """
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(bands * rows - 1)),
        lambda i: F.array_min(F.transform(F.col("words"), lambda w: F.xxhash64(i, w))),
    )
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice(F.col("_sig"), b * rows + 1, rows)).alias("bucket")),
    )
    with_sig = words.select("title", "words", signature.alias("_sig"))
    return with_sig.select("title", "words", F.explode(buckets).alias("b")).select(
        "title", "words", "b.band", "b.bucket"
    )


def jaccard(a, b):
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def near_duplicate_titles(titles: DataFrame, threshold: float = 0.85, bands: int = 16, rows: int = 6) -> DataFrame:
    """Pairs (title_a < title_b) of normalised titles with word Jaccard >= threshold.

    Titles with the same words are one text to compare; only its hash goes through
    the bands, and words are fetched for the distinct candidate pairs alone.
    """
    words = word_sets(titles).withColumn("words", F.array_sort("words")).withColumn("id", F.xxhash64("words"))
    texts = checkpointed(words.groupBy("id").agg(F.first("words").alias("words")))
    banded = minhash_bands(texts.select(F.col("id").alias("title"), "words"), bands, rows).select("title", "band", "bucket")
    left, right = (banded.select(F.col("title").alias(x), "band", "bucket") for x in ("a", "b"))
    candidates = left.join(right, ["band", "bucket"]).where("a < b").select("a", "b").distinct()
    sides = [texts.select(F.col("id").alias(x), F.col("words").alias(f"{x}_words")) for x in ("a", "b")]
    alike = (
        candidates.join(sides[0], "a").join(sides[1], "b")
        .select("a", "b", jaccard(F.col("a_words"), F.col("b_words")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    both = alike.unionByName(alike.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity")).unionByName(
        texts.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("similarity"))
    )
    named = [words.select(F.col("id").alias(x), F.col("title").alias(f"title_{x}")) for x in ("a", "b")]
    return both.join(named[0], "a").join(named[1], "b").where("title_a < title_b").select("title_a", "title_b", "similarity")


def miss_probability(similarity: float, bands: int = 16, rows: int = 6) -> float:
    """Chance that a pair of the given similarity never shares a band bucket."""
    return math.pow(1 - math.pow(similarity, rows), bands)
