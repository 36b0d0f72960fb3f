"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set. Documents whose fingerprints differ in few bits
form groups, also through others.

Links are searched among distinct fingerprints only. Two fingerprints that
differ in at most d bits agree on at least two of d + 2 blocks of bits, so each
fingerprint is sent to one cell per pair of blocks, and each cell is searched with a
Gray-ordered index (:mod:`marketlens.llm.gray_index`). A cell reports one edge per
fingerprint that it links, never all pairs. Cells that hold too many fingerprints
are split into smaller ones that together still compare every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import saved, smallest_reachable
from marketlens.llm.gray_index import GrayIndex, gray_rank
from marketlens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CELL_ROWS = 100_000
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text; 0 if it has no words, its whole word sequence if it has fewer than ``words``."""
    tokens = (text or "").encode().lower().split()  # ASCII letters and white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(tokens) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.array(
            [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[i : i + SHINGLES_AT_ONCE], ends[i:])], dtype="<u8"
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text, words: int = SHINGLE_WORDS):
    """Column of fingerprints, as signed 64-bit integers."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def block_masks(max_distance: int) -> list[int]:
    """One mask per pair of the max_distance + 2 blocks that the 64 bits fall into."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _cells(fingerprints: DataFrame, max_distance: int, cell_rows: int) -> DataFrame:
    """(cell, fingerprint) with every pair of fingerprints that may link in a common cell."""
    signed = np.array(block_masks(max_distance), dtype=np.uint64).view(np.int64).tolist()
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]
    keyed = fingerprints.select("fp", F.explode(F.array(*keys)).alias("cell"))
    crowded = keyed.groupBy("cell").count().where(F.col("count") > cell_rows)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / (cell_rows / 2)).cast("int")
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("parts")).cast("int")
    return (
        keyed.join(crowded, "cell", "left")
        .select("fp", "cell", F.when(F.col("count").isNull(), 1).otherwise(parts).alias("parts"))
        .select("fp", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("fp", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )


def _cell_links(max_distance: int):
    """Function for mapInArrow over rows sorted by cell: (fp, linked fp) edges of each cell."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(cells: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
            _, at, size = np.unique(cells, return_inverse=True, return_counts=True)
            several = size[at] > 1
            if not several.any():
                return
            cells, fps = cells[several], fps[several].view(np.uint64)
            order = np.lexsort((gray_rank(fps), cells))
            cells, fps = cells[order], fps[order]
            root = GrayIndex(fps, cells).components(max_distance)
            moved = root != np.arange(len(root))
            pair = [fps[moved].view(np.int64), fps[root[moved]].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pair], ["fp", "linked"])

        cells, fps = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            cells = np.r_[cells, batch.column(0).to_numpy(zero_copy_only=False)]
            fps = np.r_[fps, batch.column(1).to_numpy(zero_copy_only=False)]
            # The last cell may go on in the next batch.
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0
            if whole >= CELL_ROWS:
                yield from search(cells[:whole], fps[:whole])
                cells, fps = cells[whole:], fps[whole:]
        if len(cells):
            yield from search(cells, fps)

    return links


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Edges (fp, linked) that connect every group of distinct ``fingerprints`` (column ``fp``)."""
    cells = _cells(fingerprints, max_distance, cell_rows).select("cell", "fp")
    return (
        cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_cell_links(max_distance), "fp long, linked long")
    )


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_distance`` differing bits, the document itself included. Texts
    that are null, empty or blank have fingerprint zero and are linked like any
    other. Repeated rows stay. A row without doc_id belongs to the group of its
    fingerprint; its component is null if only such rows have that fingerprint.
    Other columns are ignored.
    """
    prints = saved(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("fp")))
    firsts = saved(prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    links = link_fingerprints(firsts.select("fp"), max_distance, cell_rows)
    ends = firsts.select(F.col("fp").alias("linked"), F.col("first_id").alias("linked_id"))
    edges = smallest_reachable(
        links.distinct().join(firsts, "fp").join(ends, "linked")
        .select(F.greatest("first_id", "linked_id").alias("src"), F.least("first_id", "linked_id").alias("dst"))
    )
    groups = saved(
        firsts.join(edges.withColumnRenamed("src", "first_id"), "first_id", "left")
        .select("fp", F.coalesce("dst", "first_id").alias("component_id"))
    )
    return prints.join(groups, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group, with the same columns.

    Of rows with the same doc_id one stays. Rows without doc_id stay, as nothing
    says which of them to prefer. ``options`` are those of :func:`near_duplicates`.
    """
    groups = saved(near_duplicates(docs, **options).where("doc_id IS NOT NULL"))
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a tables folder."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
