"""Rank listing titles for search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import normalise_title
from marketlens.sources.tables import checkpointed

# How fast further occurrences of a word lose weight, and how much long titles are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def word_sequences(texts: DataFrame, column: str, name: str) -> DataFrame:
    """(name, words): the distinct word sequences of a text column, joined by spaces and as an array.

    Case, spacing and punctuation don't matter, accents do. Texts without words are left out.
    """
    distinct = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
    words = F.regexp_extract_all(normalise_title("text"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    split = distinct.select(words.alias("words")).where(F.size("words") > 0).distinct()
    return split.select(F.array_join("words", " ").alias(name), "words")


def best_titles(terms: DataFrame, titles: DataFrame, best: int = 10) -> DataFrame:
    """(term, rank, title, score): the ``best`` titles for each term by BM25; titles without a word of the term are left out.

    ``terms`` and ``titles`` come from :func:`word_sequences`. Only words that terms hold are looked up.
    """
    titles = checkpointed(titles)
    size = titles.agg(F.count("*").alias("titles"), F.avg(F.size("words")).alias("mean_length"))
    wanted = terms.select("term", F.explode(F.array_distinct("words")).alias("word"))
    index = (
        titles.select("title", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(wanted.select("word").distinct(), "word", "left_semi")
        .groupBy("word", "title", "length").agg(F.count("*").alias("times"))
    )
    holding = index.groupBy("word").agg(F.count("*").alias("holding"))

    def score(times: Column, length: Column, holding: Column) -> Column:
        rarity = F.log(1 + (F.col("titles") - holding + 0.5) / (holding + 0.5))
        long = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / F.col("mean_length")
        return rarity * times * (SATURATION + 1) / (times + SATURATION * long)

    weighed = index.join(holding, "word").join(F.broadcast(size)).select(  # One row.
        "word", "title", score(F.col("times"), F.col("length"), F.col("holding")).alias("score")
    )
    found = wanted.join(weighed, "word").groupBy("term", "title").agg(F.round(F.sum("score"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("score"), "title"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("term", "rank", "title", "score")


def search_term_titles(searches: DataFrame, listings: DataFrame, best: int = 10) -> DataFrame:
    """The titles in ``listings`` that match each saved keyword search best."""
    return best_titles(
        word_sequences(searches.where("endpoint = 'products'"), "query", "term"),
        word_sequences(listings, "product_title", "title"), best,
    )
