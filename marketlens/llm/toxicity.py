"""Toxic documents by two class-conditional Kneser-Ney models.

One model is learned from toxic documents, one from ordinary ones. Both spell words
letter by letter, each letter given the word's beginning, with absolute
discounting. What a class has rarely seen backs off to counts that both classes
share, so a rare word says little about either, while a word that toxic texts
repeat stands out, as do words that begin like it.

A text's log-likelihoods under both models are compared per word, and their
differences normalised by length: over all words, over those beyond a margin, and
over the most toxic ones. A logistic function turns these figures into a
probability. It is fitted on labelled documents that neither model has seen.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import sample_by_label
from marketlens.llm.letters import IS_LETTER
from marketlens.sources.tables import read_table

SAMPLE_DOCS = 2_500  # labelled documents per class that the models are fitted on; a fifth only sets the probabilities
THRESHOLD = 0.3
DISCOUNT = 0.75
MARGIN = 3.0
BYTES_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 50

_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def spell(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words, each word closed by an end mark.

    Returns, per letter, a key for the word up to and including it, one for the part
    before it, and one for it and the two letters before; then the place of each
    word's first letter, and each text's number of words.
    """
    encoded = [t.lower().encode() for t in texts]
    raw = np.frombuffer(b"\0" + b"\0".join(encoded) + b"\0", dtype=np.uint8)
    letter = IS_LETTER[raw]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    letters = np.where(letter, raw, 0)[kept].astype(np.uint64)
    ends = letters == 0
    first = np.flatnonzero(np.r_[True, ends[:-1]])[: ends.sum()]
    sizes = np.diff(np.r_[first, len(letters)])
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    part = (letters + np.uint64(1)) * _POWERS[place & 63]
    total = np.cumsum(part, dtype=np.uint64)
    upto = total - np.repeat(total[first] - part[first], sizes)
    before = np.r_[np.zeros(2, np.uint64), letters]
    short = (before[:-2] << np.uint64(16)) | (before[1:-1] << np.uint64(8)) | letters
    word_starts = np.flatnonzero(letter[1:] & ~letter[:-1])
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    words = np.diff(np.searchsorted(word_starts, np.r_[0, text_ends]))
    return upto * _SPREAD, (upto - part) * _SPREAD, short, first, words


class KeyedValues:
    """Numbers by 64-bit keys. Sorted by key, those whose keys begin alike lie together, most of them alone."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        starts = np.arange((1 << bits) + 1)
        self.first = np.searchsorted((self.keys >> self.shift).astype(np.int64), starts).astype(np.int32)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 if it has none, and whether it has one."""
        values, known = np.zeros(len(keys), dtype=np.float32), np.zeros(len(keys), dtype=bool)
        slots = (keys >> self.shift).astype(np.int64)
        at, end = self.first[slots], self.first[slots + 1]
        left = np.flatnonzero(at < end)
        at, end, keys = at[left], end[left], keys[left]
        while len(left):
            same = self.keys[at] == keys
            values[left[same]] = self.values[at[same]]
            known[left[same]] = True
            at += 1
            more = ~same & (at < end)
            left, at, end, keys = left[more], at[more], end[more], keys[more]
        return values, known


def _counted(texts: Sequence[str]) -> pd.DataFrame:
    """How often each beginning of a word occurs in the texts."""
    counts = pd.DataFrame({c: np.empty(0, dtype=np.uint64) for c in ("key", "before", "short")} | {"n": np.empty(0, dtype=int)})
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        upto, before, short, _, _ = spell(texts[start : start + TEXTS_AT_ONCE])
        keys, at, n = np.unique(upto, return_index=True, return_counts=True)
        new = pd.DataFrame({"key": keys, "before": before[at], "short": short[at], "n": n})
        counts = pd.concat([counts, new]).groupby("key", as_index=False).agg({"before": "first", "short": "first", "n": "sum"})
    return counts


def _shared_letters(short: np.ndarray) -> np.ndarray:
    """Probability of each entry's letter after two others, from the number of beginnings it ends in."""
    grams, entry, n = np.unique(short, return_inverse=True, return_counts=True)
    _, context = np.unique(grams >> np.uint64(8), return_inverse=True)
    total, kinds = np.bincount(context, weights=n)[context], np.bincount(context)[context]
    return ((np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds / 64) / total)[entry]


class ToxicityModel:
    """Log-likelihood ratios of letters after the beginnings of words, and the weights of a text's figures."""

    def __init__(self, toxic: Sequence[str], ordinary: Sequence[str]):
        both = _counted(toxic).merge(_counted(ordinary), how="outer", on="key", suffixes=("", "_other"))
        before = both["before"].where(both["before"].notna(), both["before_other"]).to_numpy(dtype=np.uint64)
        short = both["short"].where(both["short"].notna(), both["short_other"]).to_numpy(dtype=np.uint64)
        contexts, context = np.unique(before, return_inverse=True)
        shared = _shared_letters(short)
        likely, left = [], []
        for n in (both["n"].fillna(0).to_numpy(), both["n_other"].fillna(0).to_numpy()):
            total, kinds = np.bincount(context, weights=n), np.bincount(context, weights=n > 0)
            left.append(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0))
            likely.append(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[context] + left[-1][context] * shared)
        self.seen = KeyedValues(both["key"].to_numpy(dtype=np.uint64), np.log(likely[0] / likely[1]))
        self.unseen = KeyedValues(contexts, np.log(left[0] / left[1]))
        self.weights = np.zeros(5)
        self.centre, self.scale = np.zeros(4), np.ones(4)

    def figures(self, texts: Sequence[str | None]) -> np.ndarray:
        """Per text: mean difference per word, mean beyond the margin, highest, mean of the three highest."""
        result = np.zeros((len(texts), 4))
        group: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(i)
            size += len(text or "")
            if size >= BYTES_AT_ONCE or i == len(texts) - 1:
                result[group] = self._figures([texts[k] or "" for k in group])
                group, size = [], 0
        return result

    def _figures(self, texts: Sequence[str]) -> np.ndarray:
        upto, before, _, first, counts = spell(texts)
        result = np.zeros((len(texts), 4))
        if not len(first):
            return result
        ratio, known = self.seen.get(upto)
        rest = np.flatnonzero(~known)
        fallback, known = self.unseen.get(before[rest])
        ratio[rest] = np.where(known, fallback, 0)
        words = np.add.reduceat(ratio, first)
        for i, own in enumerate(np.split(words, np.cumsum(counts)[:-1])):
            if len(own):
                top = np.partition(own, -3)[-3:] if len(own) > 3 else own
                result[i] = own.mean(), np.maximum(own - MARGIN, 0).mean(), top.max(), top.mean()
        return result

    def calibrate(self, texts: Sequence[str], toxic: np.ndarray, share: float) -> None:
        """Fit the logistic function to texts that are new to the models; ``share`` of all documents are toxic."""
        x = self.figures(texts)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        x = np.c_[(x - self.centre) / self.scale, np.ones(len(x))]
        weight = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (weight * (p - toxic)) + 0.1 * self.weights
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(5)
            self.weights -= np.linalg.solve(curve, slope)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        x = (self.figures(texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -50, 50)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on about ``sample_docs`` documents of each class; ``labels`` (doc_id, toxic) names the ones to learn from.

    The sample depends only on the doc_ids. Labels that are null or have no document do not count.
    """
    marked = labels.select("doc_id", "toxic").where("toxic IN (0, 1) AND doc_id IS NOT NULL").distinct()
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    rows = sorted(sample_by_label(marked, "toxic", sample_docs))
    chosen = {(r.doc_id, r.toxic): i % 5 == 0 for i, r in enumerate(rows)}
    texts = docs.where(F.col("doc_id").isin([doc_id for doc_id, _ in chosen])).select("doc_id", "text").collect()
    known: dict[tuple[int, bool], list[str]] = {(c, k): [] for c in (0, 1) for k in (False, True)}
    for row in sorted(texts, key=lambda r: (r.doc_id, r.text or "")):
        for toxic in (0, 1):
            if (row.doc_id, toxic) in chosen:
                known[toxic, chosen[row.doc_id, toxic]].append(row.text or "")
    model = ToxicityModel(known[1, False], known[0, False])
    new = known[1, True] + known[0, True]
    if new:
        share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
        model.calibrate(new, np.arange(len(new)) < len(known[1, True]), share)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, computed from ``text`` alone; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    # Else a filter on the result would run the scoring a second time.
    return docs.withColumn("toxicity", score.asNondeterministic()("text"))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    Learned from those ``labels`` (doc_id, toxic) that are not held out; without any,
    every score is 0.5. Null and empty texts get the score of a text without
    words. Repeated rows stay; other columns are ignored. A null doc_id has a null
    ``held_out``.
    """
    model = train_toxicity_model(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of a tables folder."""
    return predict_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
