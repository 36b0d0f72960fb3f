"""Compare documents by fingerprints that follow their edit distance (:mod:`marketlens.llm.edit_embedding`).

Copies with few edits are found by bit sampling: a band is a fixed choice of a
fingerprint's bits, and fingerprints that agree on one are compared in full. A text
is banded by the last two stretches of its walk that it fills, so copies of slightly
different length have at least one stretch in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved, smallest_reachable
from marketlens.llm.edit_embedding import SAMPLES, fingerprint_column, likeness_column, likenesses, unpacked
from marketlens.llm.gray_index import merge_labels
from marketlens.llm.groups import by_group

BANDS = 16  # per stretch
BAND_BITS = 20
MIN_LIKENESS = 0.8


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they are.

    ``versions`` has doc_id, text, edited_text and next_id, the doc_id of another
    row to compare with. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. Null texts are empty; near_next
    is null where no row has next_id. Repeated rows stay; other columns are ignored.
    """
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited_text"))
    prints = saved(
        versions.select(
            "doc_id", "next_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
            fingerprint_column(text).alias("fp"), fingerprint_column(edited).alias("edited_fp"),
        )
    )
    others = prints.select(F.col("doc_id").alias("next_id"), F.col("fp").alias("next_fp")).dropDuplicates(["next_id"])
    return prints.join(others, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.hex("fp")).alias("fingerprint"), F.lower(F.hex("edited_fp")).alias("edited_fingerprint"),
        likeness_column("fp", "edited_fp").alias("near_edited"), likeness_column("fp", "next_fp").alias("near_next"),
    )


@lru_cache(maxsize=1)
def _band_bits() -> np.ndarray:
    chance = np.random.default_rng(7)
    return np.stack([chance.choice(SAMPLES, BAND_BITS, replace=False) for _ in range(BANDS)])


def band_keys(prints: list[bytes]) -> list[list[int]]:
    """Keys of the bands of each fingerprint."""
    keys = []
    for steps, bits in zip(*unpacked(prints)):
        filled = max(int(steps) // SAMPLES, 1).bit_length()  # stretches that the walk fills, the first always
        own = []
        for stretch in range(max(filled - 2, 0), filled):
            chosen = bits[stretch][_band_bits()] if len(bits) else np.zeros((BANDS, BAND_BITS), np.uint8)
            own += [xxhash.xxh64_intdigest(c.tobytes(), stretch * BANDS + i) - (1 << 63) for i, c in enumerate(chosen)]
        keys.append(own)
    return keys


def _links(min_likeness: float):
    """Function that compares the fingerprints of each band key and links those alike, with few edges."""

    def link(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, ids = table.column("band").to_numpy(), table.column("first_id").to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        prints = table.column("fp")
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if end - start < 2:
                continue
            steps, bits = unpacked(prints.slice(start, end - start).to_pylist())
            labels = np.arange(end - start)
            for i in range(len(labels) - 1):
                # Those already linked need no comparison, so many copies of a text do not cost all their pairs.
                others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
                for part in np.array_split(others, len(others) // 1000 + 1):
                    near = part[likenesses((steps[[i]], bits[[i]]), (steps[part], bits[part])) >= min_likeness]
                    labels = merge_labels(labels, np.full(len(near), i), near)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            if len(moved):
                a, b = ids[start + moved], ids[start + labels[moved]]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["src", "dst"])

    return by_group("band", link)


def near_copies(docs: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """(doc_id, component_id) for every row of ``docs`` (doc_id, text): the smallest doc_id among its near copies.

    Links lead from text to text whose fingerprints are at least ``min_likeness``
    alike. Null texts are empty, and all empty texts are copies of each other. A row
    without doc_id belongs to the group of its text. Other columns are ignored.
    """

    @F.pandas_udf("array<long>")
    def bands(prints: pd.Series) -> pd.Series:
        return pd.Series(band_keys(prints.tolist()), dtype=object)

    prints = saved(docs.select("doc_id", fingerprint_column("text").alias("fp")))
    firsts = saved(prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    banded = firsts.select("first_id", "fp", F.explode(bands("fp")).alias("band"))
    links = banded.repartition("band").sortWithinPartitions("band", "first_id").mapInArrow(_links(min_likeness), "src long, dst long")
    groups = firsts.join(smallest_reachable(links.distinct()).withColumnRenamed("src", "first_id"), "first_id", "left")
    return prints.join(groups.select("fp", F.coalesce("dst", "first_id").alias("component_id")), "fp", "left").select("doc_id", "component_id")
