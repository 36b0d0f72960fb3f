"""Documents with awkward values, all made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators' own results and steps use.
CLASHING = ("fp", "size", "score", "held_out", "language", "toxicity", "row", "word", "n", "rank", "ids", "component_id")


def words(chance: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and clashing extra columns."""
    chance = random.Random(3)
    rows = [
        (1, None, "en", "a", None), (2, "", "en", None, 0), (3, " \n\t", None, "a", 3), (4, "!!! 123", "de", "b", 7),
        (None, "no identity", "en", "a", 11), (5, "twice the same", "en", "b", 14), (5, "twice the same", "en", "b", 14),
        (6, words(chance, "abcdefgh", 30_000), "en", "a", None), (7, "x" * 100_000, "de", "b", None),
    ]
    rows += [(10 + i, words(chance, "aeinrst", 40), "en", "a", None) for i in range(20)]
    rows += [(40 + i, words(chance, "aeöüßkz", 40), "de", "b", None) for i in range(20)]
    df = spark.createDataFrame(rows, DOCS)
    for name in CLASHING:
        df = df.selectExpr("*", f"'other' AS {name}")
    return df.cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
