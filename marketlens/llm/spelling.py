"""Group spelling variants: rare words that differ in one letter from a far more frequent one.

Words near each other are found by reducing the alphabet. Each letter is hashed to one
of a few symbols, so words fall into reduced words, and the one-edit neighbourhood
of a reduced word is small enough to be written out in full, replaced letters
included. It is joined with the reduced words that occur, and the words behind each
match are verified letter by letter.

A neighbourhood grows with the square of the word's length, so very long words are
matched by their ends instead: one edit leaves either end as it was.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_CHARS, MIN_COUNT = 6, 5
# How much more frequent than a variant its right form is.
RATIO = 5
SYMBOLS = "01234567"
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
# The longest word whose neighbourhood is written out.
LONGEST = 40
# What a task holds at a time.
WORDS_AT_ONCE, TEXTS_AT_ONCE = 1 << 16, 1 << 9


def _counter(min_chars: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= min_chars}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in batch.column(0).slice(start, TEXTS_AT_ONCE).to_pylist():
                    # Lower-casing bytes changes only A-Z.
                    counts.update(WORD.findall(text.encode().lower().decode()))
                    if len(counts) > WORDS_AT_ONCE:
                        yield rows()
                        counts.clear()
        yield rows()

    return count


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of letters in the column ``text``, A-Z in lower case, and how often each occurs in all rows.

    Null texts have no words; other columns are ignored.
    """
    counted = docs.where("text IS NOT NULL").select("text").mapInArrow(_counter(min_chars), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduced(word: Column) -> Column:
    """``word`` with each letter hashed to one of SYMBOLS."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def neighbourhood(word: Column) -> Column:
    """A reduced word and those one edit away, as an array.

    Two words are matched from one side only: the longer one by a deleted symbol, the
    one with the smaller symbol by a replaced one. So words with an added symbol, or a
    smaller one, are left to the other side.
    """
    places = F.sequence(F.lit(1), F.length(word))
    before, after = lambda i: F.substring(word, F.lit(1), i - 1), lambda i: F.substring(word, i + 1, F.length(word))
    deleted = F.transform(places, lambda i: F.concat(before(i), after(i)))
    symbols = F.array(*map(F.lit, SYMBOLS))
    replaced = F.transform(places, lambda i: F.transform(
        F.filter(symbols, lambda s: s > F.substring(word, i, F.lit(1))), lambda s: F.concat(before(i), s, after(i))
    ))
    return F.array_distinct(F.concat(F.array(word), deleted, F.flatten(replaced)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): pairs of words of ``vocabulary`` (word, n) that are one edit apart, each pair once."""
    cells = vocabulary.where(F.length("word") <= LONGEST).select("word", "n", reduced(F.col("word")).alias("cell"))
    distinct = saved(cells.select("cell").distinct())
    variants = distinct.select(F.col("cell"), F.explode(neighbourhood(F.col("cell"))).alias("other_cell"))
    matches = variants.join(distinct.select(F.col("cell").alias("other_cell")), "other_cell")
    others = cells.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("cell").alias("other_cell"))
    once = (F.col("cell") != F.col("other_cell")) | (F.col("word") < F.col("other"))
    short = (
        matches.join(cells, "cell").join(others, "other_cell")
        .where(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")
    )
    return short.unionByName(_near_long_words(vocabulary))


def _near_long_words(vocabulary: DataFrame) -> DataFrame:
    """The pairs of :func:`near_words` in which a word is longer than LONGEST."""
    half = LONGEST // 2
    ends = F.array(F.concat(F.lit("^"), F.left("word", F.lit(half))), F.concat(F.lit("$"), F.right("word", F.lit(half))))
    words = vocabulary.where(F.length("word") >= LONGEST).select("word", "n", F.explode(ends).alias("end"))
    others = words.select("end", F.col("word").alias("other"), F.col("n").alias("other_n"))
    longer = F.greatest(F.length("word"), F.length("other")) > LONGEST
    return (
        words.join(others, "end").where((F.col("word") < F.col("other")) & longer & (F.levenshtein("word", "other", 1) == 1))
        .select("word", "n", "other", "other_n").distinct()
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends by going from form to form.

    A form is more frequent than its word, so there are no circles. Every round doubles the steps taken.
    """
    tops = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = tops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(tops.join(onward, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return tops
        tops = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = RATIO) -> DataFrame:
    """The words of ``docs`` (text) with the more frequent form that each one is a variant of.

    Columns: word, form, root, n, n_near, form_n. ``n_near`` counts the words one inserted,
    deleted or replaced letter away. The most frequent of them (ties: the first in code-point order) is
    the ``form`` if it occurs at least ``ratio`` times as often, else form and form_n are null.
    ``root`` follows the forms to the last, and is the word itself if it has none. Rows
    without a text add nothing, repeated rows count again, and an empty table gives no words.
    """
    vocabulary = saved(count_words(docs, min_chars, min_count))
    pairs = saved(near_words(vocabulary))
    both = pairs.unionByName(pairs.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")
    ))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= F.col("n") * ratio
    found = saved(near.select(
        "word", "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
    ))
    roots = last_forms(found.where("form IS NOT NULL"))
    return vocabulary.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
