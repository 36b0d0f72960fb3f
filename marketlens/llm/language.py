"""Language of documents whose words may switch between languages.

A linear-chain conditional random field labels every word of a text. A word's
score for a language adds up weights of its letters' trigrams, of its first and
last three letters and of the word itself; weights between languages say how
readily a text switches. The forward-backward algorithm turns the scores into the
probability of each language at each word, and a document's language is the one
with the most words by expectation.

The field is fitted on a bounded sample of labelled documents, cut into runs of
words that are strung together across languages, so that switches are learned too.
Letters are bytes here: ASCII letters and all of a non-ASCII character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import sample_by_label
from marketlens.llm.letters import IS_LETTER
from marketlens.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_DOCS = 300  # labelled documents per language that the field is fitted on
BUCKETS = 1 << 16
KINDS = 4  # trigrams, first letters, last letters, whole words
RUN_WORDS = 24
RUNS_IN_SEQUENCE = 4
SEQUENCES_IN_BATCH = 64
EPOCHS = 3
STEP = 0.3
BYTES_AT_ONCE = 1 << 20


@dataclass
class Words:
    """The words of several texts as numbers of their features."""

    counts: np.ndarray  # words per text
    trigrams: np.ndarray  # of all letters
    first: np.ndarray  # each word's first letter in trigrams
    whole: np.ndarray  # (3, words): first letters, last letters, whole word


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(16)


def read_words(texts: Sequence[str]) -> Words:
    encoded = [t.lower().encode() for t in texts]
    ends = np.cumsum([len(e) + 1 for e in encoded])
    raw = np.frombuffer(b"\0" + b"\0".join(encoded) + b"\0", dtype=np.uint8)
    letter = IS_LETTER[raw]
    x = np.where(letter, raw, 0).astype(np.uint32)
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    stops = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    at = np.flatnonzero(letter)
    trigrams = _bucket((x[at - 1] << np.uint32(16)) ^ (x[at] << np.uint32(8)) ^ x[at + 1])
    sizes = stops - starts
    first = np.cumsum(sizes) - sizes
    head, tail = x[starts], x[stops - 1]
    for k in (1, 2):
        long = sizes > k
        head = (head << np.uint32(8)) | np.where(long, x[np.minimum(starts + k, len(x) - 1)], 0)
        tail = (tail << np.uint32(8)) | np.where(long, x[stops - 1 - k], 0)
    place = np.arange(len(at)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(256, 31, dtype=np.uint32), dtype=np.uint32)
    whole = np.add.reduceat(x[at] * powers[place & 255], first) if len(first) else head
    counts = np.diff(np.searchsorted(starts, np.r_[0, ends] + 1))
    return Words(counts, trigrams, first, np.stack([_bucket(head), _bucket(tail), _bucket(whole)]))


def forward_backward(
    scores: np.ndarray, active: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and the expected number of moves between labels.

    ``scores[t, d]`` has the label scores of word t of sequence d. Sequences are
    sorted by length, longest first; ``active[t]`` of them have a word t.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward = np.zeros_like(local)
    forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        n = active[t]
        reach = (forward[t - 1, :n] @ move) * local[t, :n]
        forward[t, :n] = reach / reach.sum(axis=1, keepdims=True)
    backward = np.ones_like(local[0])
    moves = np.zeros_like(move)
    for t in range(len(local) - 1, 0, -1):
        n = active[t]
        after = local[t, :n] * backward[:n]
        before = after @ move.T
        total = (forward[t - 1, :n] * before).sum(axis=1, keepdims=True)
        moves += move * (forward[t - 1, :n].T @ (after / total))
        forward[t, :n] *= backward[:n]
        backward[:n] = before / before.sum(axis=1, keepdims=True)
    forward[0] *= backward
    return forward / np.maximum(forward.sum(axis=2, keepdims=True), 1e-300), moves


def _in_rows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of sequences go in a (time, sequence) grid sorted by length: time, column, order, active."""
    order = np.argsort(-counts, kind="stable")
    column = np.empty_like(order)
    column[order] = np.arange(len(order))
    time = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    active = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left")
    return time, np.repeat(column, counts), order, active


class LanguageField:
    """Weights of the conditional random field."""

    def __init__(self, languages: Sequence[str]):
        self.languages = list(languages)
        self.weights = np.zeros((len(languages), KINDS, BUCKETS), dtype=np.float32)
        self.transitions = np.zeros((len(languages), len(languages)))

    def _scores(self, words: Words) -> np.ndarray:
        return np.stack(
            [
                np.add.reduceat(w[0][words.trigrams], words.first) + w[1][words.whole[0]] + w[2][words.whole[1]] + w[3][words.whole[2]]
                for w in self.weights
            ],
            axis=1,
        )

    def word_probabilities(self, words: Words, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of each word, and expected moves, for sequences of ``counts`` words."""
        time, column, _, active = _in_rows(counts)
        grid = np.zeros((counts.max(), len(counts), len(self.languages)), dtype=np.float64)
        grid[time, column] = self._scores(words)
        likely, moves = forward_backward(grid, active, self.transitions)
        return likely[time, column], moves

    def fit(self, texts: Sequence[str], languages: Sequence[str], seed: int = 0) -> LanguageField:
        """Fit to labelled texts by adaptive gradient steps over batches of strung-together runs."""
        chance = np.random.default_rng(seed)
        runs: list[tuple[str, int]] = []
        for text, language in zip(texts, languages):
            tokens = text.split()
            for i in range(0, len(tokens), RUN_WORDS):
                runs.append((" ".join(tokens[i : i + RUN_WORDS]), self.languages.index(language)))
        seen, seen_moves = np.full_like(self.weights, 1e-2), np.full_like(self.transitions, 1e-2)
        in_batch = RUNS_IN_SEQUENCE * SEQUENCES_IN_BATCH
        for _ in range(EPOCHS):
            order = chance.permutation(len(runs))
            for start in range(0, len(order), in_batch):
                batch = [runs[i] for i in order[start : start + in_batch]]
                words = read_words([text for text, _ in batch])
                labels = np.repeat([label for _, label in batch], words.counts)
                counts = np.add.reduceat(words.counts, np.arange(0, len(batch), RUNS_IN_SEQUENCE))
                if not len(labels):
                    continue
                likely, moves = self.word_probabilities(words, counts[counts > 0])
                inner = np.ones(len(labels), dtype=bool)
                inner[np.cumsum(counts[counts > 0]) - counts[counts > 0]] = False
                at = np.flatnonzero(inner)
                np.subtract.at(moves, (labels[at - 1], labels[at]), 1)
                likely[np.arange(len(labels)), labels] -= 1
                self._step(words, likely / len(labels) * 100, seen)
                moves *= 100 / len(labels)
                seen_moves += moves**2
                self.transitions -= STEP * moves / np.sqrt(seen_moves)
        return self

    def _step(self, words: Words, slope: np.ndarray, seen: np.ndarray) -> None:
        sizes = np.diff(np.r_[words.first, len(words.trigrams)])
        for label in range(len(self.languages)):
            own = slope[:, label]
            for kind in range(KINDS):
                of = words.trigrams if kind == 0 else words.whole[kind - 1]
                total = np.bincount(of, weights=np.repeat(own, sizes) if kind == 0 else own, minlength=BUCKETS)
                seen[label, kind] += total**2
                self.weights[label, kind] -= STEP * total / np.sqrt(seen[label, kind])

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """(language, share of the words by expectation) of each text; ``und`` and 0 if it has no letter."""
        result = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        known.sort(key=lambda i: len(texts[i]))
        for group in _groups(known, texts):
            words = read_words([texts[i] for i in group])
            likely, _ = self.word_probabilities(words, words.counts)
            shares = np.add.reduceat(likely, np.cumsum(words.counts) - words.counts) / words.counts[:, None]
            for i, share in zip(group, shares):
                result[i] = (self.languages[int(share.argmax())], float(min(share.max(), 1.0)))
        return result


def _groups(order: list[int], texts: Sequence[str | None]) -> Iterator[list[int]]:
    """Texts of like length, so many at once as fit the memory that is meant for them."""
    group: list[int] = []
    size = 0
    for i in order:
        if group and size + len(texts[i]) > BYTES_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(texts[i])
    if group:
        yield group


def train_language_field(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageField:
    """Fit the field on about ``sample_docs`` documents of each language in ``labelled`` (doc_id, text, lang).

    Rows without text or lang do not count. The sample depends only on the doc_ids.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = sample_by_label(usable.select("doc_id", "lang"), "lang", sample_docs)
    rows = usable.where(F.col("doc_id").isin([r.doc_id for r in chosen])).select("doc_id", "lang", "text").collect()
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return LanguageField(sorted({r.lang for r in rows})).fit([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """``docs`` with a struct column ``language`` of lang_pred and score, computed from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang_pred", "score"])

    # Else a filter on the result would run the prediction a second time.
    return docs.withColumn("language", predict.asNondeterministic()("text"))


def split_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``: a fixed fifth of the documents that nothing is learned from."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang).

    Learned from the labelled rows that are not held out. A text that is null or has
    no letter is ``und`` with score 0, as is every text where there is nothing to
    learn from. Repeated rows stay; other columns are ignored. A null doc_id is not
    held out: its ``held_out`` is null and it is not learned from.
    """
    rows = split_documents(docs.select("doc_id", "text", "lang"))
    field = train_language_field(rows.where(~F.col("held_out")))
    return identify_languages(rows, field).select("doc_id", "held_out", "language.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document of a tables folder."""
    return predict_languages(read_table(spark, tables_dir, "documents"))
