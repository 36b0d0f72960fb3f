"""Byte-level BPE encoding and decoding of whole documents.

The vocabulary is a file of ranks: one base64 token and its rank per line. A
pattern splits a text into pre-tokens, and each pre-token is encoded on its own.

Texts longer than a chunk are encoded in parallel. Their chunks overlap, and each
chunk is pre-tokenised from its own start, which may lie inside a pre-token. In
the overlap its boundaries soon fall together with those of the chunk before; from
the first common boundary on both split the text alike, so that is where the chunks
are stitched. Chunks that do not meet in the overlap (one very long run of
letters) are joined and encoded as one piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import saved
from marketlens.sources.tables import read_table

# How the vocabulary's texts are split before merging. White space is named by its
# Unicode property, which both regular expression engines used here read alike.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
# The longest alternative of the pattern that needs more than one following character.
LOOKAHEAD = 3


def default_vocabulary() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=4)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(vocabulary), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_column(text, vocabulary: str):
    """Token ids of a text as little-endian unsigned 32-bit integers in one binary value."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = _encoding(vocabulary)
        return pd.Series([array("I", encoding.encode_ordinary(t or "")).tobytes() for t in texts], dtype=object)

    return encode(text)


def decode_column(ids, vocabulary: str):
    """The bytes that token ids stand for, one after another."""

    @F.pandas_udf("binary")
    def decode(values: pd.Series) -> pd.Series:
        encoding = _encoding(vocabulary)
        return pd.Series([encoding.decode_bytes(array("I", v)) for v in values], dtype=object)

    return decode(ids)


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


def cut_points(text: str, chunk: int, overlap: int) -> tuple[list[int], list[int]]:
    """Places where a chunk may be cut: in the overlap at its start, and in the one at its end.

    Places at the end count from the next chunk's start. A place after white space
    does not serve, as white space is split by what follows it; nor does one so
    near the end of the text that the pattern could not look ahead.
    """
    head, tail = [], []
    for match in _splitter().finditer(text):
        end = match.end()
        if end > len(text) - LOOKAHEAD:
            break
        if end < overlap or end >= chunk:
            if not text[end - 1].isspace():
                (head if end < overlap else tail).append(end if end < overlap else end - chunk)
    return head, tail


def _pieces(long_docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(row_id, piece_no, text): the texts of ``long_docs`` (row_id, text) cut between pre-tokens."""
    chunks = saved(
        long_docs.select(
            "row_id",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), ((F.length("text") - 1) / chunk).cast("int")),
                    lambda i: F.substring("text", i * chunk + 1, F.lit(chunk + overlap)),
                )
            ).alias("chunk_no", "text"),
        )
    )

    @F.pandas_udf("head array<int>, tail array<int>")
    def cuts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_points(t, chunk, overlap) for t in texts], columns=["head", "tail"])

    order = Window.partitionBy("row_id").orderBy("chunk_no")
    met = F.array_min(F.array_intersect(F.col("cuts.head"), F.lag("cuts.tail").over(order)))
    stitches = (
        chunks.select("row_id", "chunk_no", cuts("text").alias("cuts"))
        .withColumn("met", met)
        # Once two chunks have not met, later ones agree with each other but maybe not with the text.
        .withColumn("sure", F.min((F.col("chunk_no") == 0) | F.col("met").isNotNull()).over(order))
        .withColumn("start", F.when(F.col("sure"), F.coalesce("met", F.lit(0))))
        .select(
            "row_id", "chunk_no", "start",
            F.lead("start").over(order).alias("next_start"),
            F.lead("chunk_no").over(order).isNull().alias("last"),
            F.count("start").over(order).alias("piece_no"),
        )
    )
    first = F.coalesce("start", F.lit(0))
    end = F.when(F.col("last"), F.lit(chunk + overlap)).otherwise(chunk + F.coalesce("next_start", F.lit(0)))
    return (
        chunks.join(stitches, ["row_id", "chunk_no"])
        .select("row_id", "piece_no", "chunk_no", F.substring("text", first + 1, end - first).alias("part"))
        .groupBy("row_id", "piece_no")
        .agg(F.expr("listagg(part) WITHIN GROUP (ORDER BY chunk_no)").alias("text"))
    )


def encode_documents(
    docs: DataFrame, vocabulary: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); ``ids`` as in :func:`encode_column`.

    A null or empty text has no ids. Strings that look like special tokens are
    ordinary text. Repeated rows stay, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).select("doc_id", encode_column("text", vocabulary).alias("ids"))
    # Saved before use, as row ids given anew could differ.
    long_docs = saved(texts.where(F.length("text") > chunk).withColumn("row_id", F.monotonically_increasing_id()))
    joined = (
        _pieces(long_docs, chunk, overlap)
        .select("row_id", "piece_no", encode_column("text", vocabulary).alias("ids"))
        .groupBy("row_id")
        .agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY piece_no)").alias("ids"))
    )
    return short.unionByName(long_docs.select("row_id", "doc_id").join(joined, "row_id").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded bytes as column ``decoded``."""
    return encoded.select("doc_id", "ids", decode_column("ids", vocabulary).alias("decoded"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document of a tables folder with the multilingual vocabulary and decode it again."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), default_vocabulary())
