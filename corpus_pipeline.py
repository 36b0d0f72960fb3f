"""Turn a table of documents into token ids ready for training.

Each stage works on all that the one before kept, is written as Parquet and read
again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, language, mixing, simhash, toxicity
from marketlens.llm.common import saved
from marketlens.sources.tables import read_table

# A document whose main language has a smaller share of its words has no main language.
MIN_LANGUAGE_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a main language; fill in missing languages.

    Learns from the documents whose language is given. If none is, nothing can be
    told apart and only documents without a letter go.
    """
    field = language.train_language_field(docs)
    found = language.identify_languages(docs, field)
    if not field.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("language.lang_pred") != language.UNKNOWN) & (F.col("language.score") >= MIN_LANGUAGE_SHARE)
    return found.where(known).withColumn("lang", F.coalesce("lang", "language.lang_pred")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity models, learned from the ``labels`` table, call toxic."""
    model = toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, once."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for; copies are rows of their own."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers)."""
    encoded = bpe.encode_documents(docs, bpe.default_vocabulary())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, over the whole documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
