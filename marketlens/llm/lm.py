"""Log-likelihood of whole documents under a gated recurrent language model.

The probability of a word is that of its class after the words before it, times the
word's share of its class. The most frequent words are classes of their own; others
share one with the words that end alike. A recurrent network (:mod:`marketlens.llm.recurrent`)
predicts the class; the shares come from word counts over all documents learned from.
A word that never occurred there counts as one more word of its class.

The network is trained in rounds: each task starts from the same weights and goes
through its share of the round's documents, and the weights are averaged. Every
document is in one round. The counts of the commonest words travel with the model;
those of other words are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import saved
from marketlens.llm.recurrent import END, GatedNetwork
from marketlens.sources.tables import read_table

OWN_CLASS = 96  # words that are classes of their own, the end of a text included
ENDINGS = 95  # endings (last two bytes) that make a class; all others share one
COMMON_WORDS = 100_000  # words whose counts travel with the model
ROUNDS = 2  # each trains on its own part of the documents, and together they take every one
SMOOTHING = 0.1
CHARS_AT_ONCE = 4 << 20
END_WORD = b""  # no word is empty


def tokens(text: str | None) -> list[bytes]:
    """ASCII-lower-cased words between ASCII white space, and the end of the text."""
    return [*(text or "").encode().lower().split(), END_WORD]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(dict):
    """Number of each common word; for other words, minus one minus their class."""

    def __init__(self, common: list[tuple[bytes, int]], endings: dict[bytes, int]):
        super().__init__((word, i) for i, (word, _) in enumerate(common))
        self.endings = endings
        self.other = OWN_CLASS + ENDINGS
        own = [END_WORD, *(w for w, _ in common if w != END_WORD)][:OWN_CLASS]
        classes = {w: i for i, w in enumerate(own)}
        self.classes = np.array([classes.get(w, self.class_of(w)) for w, _ in common], dtype=np.int16)
        self.log_counts = np.log10([n + SMOOTHING for _, n in common]) if common else np.zeros(0)

    def class_of(self, word: bytes) -> int:
        return self.endings.get(word[-2:], self.other)

    def __missing__(self, word: bytes) -> int:
        return -1 - self.class_of(word)

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Classes of a text's tokens, the numbers of its common words, and its other words."""
        words = tokens(text)
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        rare = numbers < 0
        if len(self.classes):
            classes = np.where(rare, -1 - numbers, self.classes[np.maximum(numbers, 0)])
        else:
            classes = -1 - numbers
        classes[-1] = END
        return classes, numbers[~rare], [words[i] for i in np.flatnonzero(rare)]


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    class_counts: np.ndarray
    class_log_sizes: np.ndarray  # log10 of the smoothed number of tokens per class
    total: int
    distinct: int
    network: GatedNetwork


def fit_vocabulary(counts: DataFrame) -> LanguageModel:
    """Classes and their sizes from (word, n); the network only knows the classes' shares."""
    # Words above the lowest count that leaves no more than COMMON_WORDS, to an eighth of a power of two.
    level = F.floor(8 * F.log2("n")).cast("int")
    levels = {r.level: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    reached = np.cumsum([levels[x] for x in sorted(levels, reverse=True)])
    kept = sorted(levels, reverse=True)[: int((reached <= COMMON_WORDS).sum())]
    common = sorted(
        ((bytes(r.word), r.n) for r in counts.where(level >= min(kept, default=1 << 30)).collect()),
        key=lambda c: (-c[1], c[0]),
    )
    # At most one row per pair of bytes.
    groups = {
        bytes(r.ending): [r.n, r.words]
        for r in counts.groupBy(F.substring("word", -2, 2).alias("ending"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    }
    total, distinct = (sum(g[i] for g in groups.values()) for i in (0, 1))
    own = [w for w, _ in common if w != END_WORD][: OWN_CLASS - 1]
    size_of = dict(common[: OWN_CLASS + 1])
    for word in [w for w in (END_WORD, *own) if w in size_of or w == END_WORD]:
        if word[-2:] in groups:
            groups[word[-2:]][0] -= size_of.get(word, 0)
            groups[word[-2:]][1] -= 1
    ranked = sorted(groups, key=lambda e: (-groups[e][0], e))[:ENDINGS]
    vocabulary = Vocabulary(common, {e: OWN_CLASS + i for i, e in enumerate(ranked)})
    sizes = np.zeros((OWN_CLASS + ENDINGS + 1, 2))
    sizes[END] = size_of.get(END_WORD, 0), 1
    for i, word in enumerate(own, 1):
        sizes[i] = size_of[word], 1
    for ending, group in groups.items():
        sizes[vocabulary.class_of(ending)] += group
    log_sizes = np.log10(sizes[:, 0] + SMOOTHING * (sizes[:, 1] + 1))
    return LanguageModel(vocabulary, sizes[:, 0], log_sizes, total, distinct, GatedNetwork(sizes[:, 0]))


def train_network(docs: DataFrame, model: LanguageModel) -> None:
    """Train the model's network on all ``docs`` (doc_id, text), a part of them in each round."""
    spark = docs.sparkSession
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((model.vocabulary, model.network))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, start = shared.value
            network, seen = start.with_weights(start.flat()), 0
            for batch in batches:
                sequences = [vocabulary.read(text.as_py())[0] for text in batch.column(0)]
                if sequences:
                    network.train(sequences)
                    seen += sum(map(len, sequences))
            if seen:
                weights = network.flat().astype(float) * seen
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(weights))), pa.array(weights), pa.array(np.full(len(weights), seen))],
                    ["place", "weight", "seen"],
                )

        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        rows = (
            part.mapInArrow(train, "place long, weight double, seen long")
            .groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).collect()
        )
        if rows:
            model.network = model.network.with_weights(np.array([r.weight for r in sorted(rows)]))


def _read_and_score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """What a document's score needs except for the counts of its rarer words, which it lists."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, rare array<struct<word: binary, n: long>>"
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        vocabulary = model.vocabulary
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            # Texts of like length are scored together.
            order = np.argsort(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(order):
                group, size = [], 0
                while start < len(order) and (not group or size < CHARS_AT_ONCE):
                    group.append(int(order[start]))
                    size += len(texts[group[-1]].as_py() or "")
                    start += 1
                read = [vocabulary.read(texts[i].as_py()) for i in group]
                likely = model.network.log_likelihoods([classes for classes, _, _ in read]) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(group)),
                        pa.array([len(classes) for classes, _, _ in read], pa.int64()),
                        pa.array([len(common) for _, common, _ in read], pa.int64()),
                        pa.array([float(vocabulary.log_counts[common].sum()) for _, common, _ in read]),
                        pa.array([x - model.class_log_sizes[classes].sum() for x, (classes, _, _) in zip(likely, read)]),
                        pa.array([[{"word": w, "n": n} for w, n in Counter(rare).items()] for _, _, rare in read], rare_type),
                    ],
                    ["doc_id", "n_tokens", "n_known", "log_counts", "log_classes", "rare"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, schema)


def score_documents(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of the texts in ``learn_from`` (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens that occur in the texts learned
    from), train_tokens, base_score (log10 probability by smoothed word counts
    alone) and score (log10 probability by the model). A null text is empty and
    has one token, its end. Repeated rows stay; other columns are ignored.
    """
    counts = saved(count_words(learn_from))
    model = fit_vocabulary(counts)
    train_network(learn_from, model)
    # Saved before use, as row ids given anew could differ.
    read = saved(_read_and_score(docs, model).withColumn("row_id", F.monotonically_increasing_id()))
    rare = (
        read.select("row_id", F.explode("rare").alias("r")).select("row_id", "r.word", F.col("r.n").alias("times"))
        .join(counts, "word", "left")
        .groupBy("row_id")
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    log_total = float(np.log10(model.total + SMOOTHING * (model.distinct + 1)))
    return read.drop("rare").join(rare, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"),
    )


def held_out():
    """A fixed tenth of the documents that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document of a tables folder, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_documents(docs, docs.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])
