"""Fingerprints under which texts a few edits apart stay alike.

A random walk reads a text: at every step it writes down the character it stands on,
then stays or moves to the next, as a random bit for that step and character says.
All texts share these bits. Two walks over texts that differ by an edit part there
and soon fall into step again, so texts at a small edit distance have walks at a
small Hamming distance. (Chakraborty, Goldenberg and Koucky, "Streaming algorithms
for embedding and computing edit distance in the low distance regime", 2016.)

A fingerprint samples one bit at some steps of the walk: at all of the first 64, and
at 64 of each further stretch, each as long as everything before it. It so covers
texts of any length, and a stretch weighs as much as the text it covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = 256  # steps after which the shared random bits repeat
SYMBOLS = 256
SAMPLES = 64  # per stretch
GRAM = 2  # characters from the walk's place on that a sampled bit depends on
CHARS_AT_ONCE = 1 << 20
HEADER = 8  # bytes that hold the number of steps


@lru_cache(maxsize=1)
def _walk() -> tuple[list, np.ndarray]:
    """For each phase and symbol the next phase, as nested lists, and the steps spent on the symbol.

    ``rows[phase][symbol]`` is the list of the phase after that symbol, and
    ``rows[phase][SYMBOLS]`` is the phase's number.
    """
    moves = np.random.default_rng(42).integers(0, 2, (PERIOD, SYMBOLS), dtype=np.uint8)
    spent = np.zeros((PERIOD, SYMBOLS), dtype=np.int64)
    phases = np.arange(PERIOD)
    for wait in range(PERIOD - 1, -1, -1):
        spent[moves[(phases + wait) % PERIOD] == 1] = wait + 1
    rows: list[list] = [[] for _ in range(PERIOD)]
    for phase, row in enumerate(rows):
        row.extend(rows[i] for i in ((phase + spent[phase]) % PERIOD).tolist())
        row.append(phase)
    return rows, spent


@lru_cache(maxsize=64)
def _stretch(number: int) -> np.ndarray:
    """The sampled steps of a stretch, in order."""
    if number == 0:
        return np.arange(SAMPLES)
    start = SAMPLES << (number - 1)
    return start + np.sort(np.random.default_rng(number).integers(0, start, SAMPLES))


def _bits(codes: np.ndarray, places: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """One bit per step from the characters at its place."""
    mixed = steps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(GRAM):
        mixed = (mixed ^ codes[np.minimum(places + k, len(codes) - 1)]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(63)).astype(np.uint8)


def fingerprint(text: str) -> bytes:
    """Number of steps of the walk over ``text``, then its sampled bits; equal for equal texts."""
    rows, spent = _walk()
    row, step, bits, stretch = rows[0], 0, [], 0
    pending = _stretch(0)
    for start in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[start : start + CHARS_AT_ONCE + GRAM].encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = ((codes ^ (codes >> 8)) & 255).astype(np.uint8)[:CHARS_AT_ONCE]
        phases = np.fromiter(
            map(itemgetter(SYMBOLS), accumulate(symbols.tobytes(), getitem, initial=row)), np.uint8, len(symbols) + 1
        )
        row = rows[phases[-1]]
        left = step + np.cumsum(spent[phases[:-1], symbols])  # the step at which the walk leaves each character
        step = int(left[-1])
        while True:
            here = pending[pending < step]
            if len(here):
                bits.append(_bits(codes, np.searchsorted(left, here, side="right"), here))
            pending = pending[len(here) :]
            if len(pending):
                break
            stretch += 1
            pending = _stretch(stretch)
    return step.to_bytes(HEADER, "big") + np.packbits(np.concatenate(bits) if bits else np.empty(0, np.uint8)).tobytes()


def unpacked(prints: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Steps of each fingerprint's walk, and its bits by stretch; bits beyond its end are 0."""
    steps = np.array([int.from_bytes(p[:HEADER], "big") for p in prints], dtype=np.int64)
    width = -(-max(map(len, prints), default=HEADER) // 8) * 8
    raw = np.frombuffer(b"".join(p[HEADER:].ljust(width, b"\0") for p in prints), np.uint8)
    return steps, np.unpackbits(raw.reshape(len(prints), -1, SAMPLES // 8), axis=2)


def likenesses(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of the longer walk on which texts agree, from 0 to 1, pair by pair of unpacked fingerprints."""
    common, longest = np.minimum(left[0], right[0]), np.maximum(left[0], right[0])
    alike = np.zeros(len(common))
    for stretch in range(min(left[1].shape[1], right[1].shape[1])):
        start, end = (SAMPLES << stretch) >> 1 if stretch else 0, SAMPLES << stretch
        sampled = np.searchsorted(_stretch(stretch), common)
        differ = (left[1][:, stretch] ^ right[1][:, stretch]) & (np.arange(SAMPLES) < sampled[:, None])
        # Half of the bits of unlike texts agree by chance.
        share = 1 - 2 * differ.sum(axis=1) / np.maximum(sampled, 1)
        alike += np.where(sampled > 0, np.maximum(np.minimum(end, common) - start, 0) * share, 0)
    return np.where(longest > 0, np.clip(alike / np.maximum(longest, 1), 0, 1), 1.0)


def likeness(left: bytes, right: bytes) -> float:
    """Likeness of two fingerprints' texts; 1 for equal fingerprints."""
    return 1.0 if left == right else float(likenesses(unpacked([left]), unpacked([right]))[0])


@F.pandas_udf(T.BinaryType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text; a null text counts as empty."""
    return pd.Series([fingerprint(t or "") for t in texts], dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness_column(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two columns of fingerprints; null where either is null."""
    result = np.full(len(left), np.nan)
    known = np.flatnonzero(left.notna() & right.notna())
    for part in np.array_split(known, len(known) // 1000 + 1):
        if len(part):
            result[part] = likenesses(unpacked(left.iloc[part].tolist()), unpacked(right.iloc[part].tolist()))
    result[(left == right).to_numpy()] = 1
    return pd.Series(result)
