"""Token records, conversation repair and spelling variants, against plain Python over rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import records, repair, spelling


# -- token records ---------------------------------------------------------------------
def plain_checksum(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_of_many_payloads():
    payloads = [random.Random(n).randbytes(2 * n) for n in (0, 1, 2, 3, 7, 0, 9, 64, 1)]
    found = records.masked_checksums(b"".join(payloads), np.array([len(p) for p in payloads]))
    assert found.tolist() == [plain_checksum(p) for p in payloads]


def test_pieces_give_the_ids_of_whole_texts():
    chance = random.Random(2)
    parts = ["don't", "'story", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x85", "\x1c", "été", "12", "!!", ",", ".", "Word", "'", "漢字",
             "🙂", "<|endoftext|>", "\0", "ʰ", "×", "x" * 50]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 30))) for _ in range(5000)]
    encoder = records.PieceEncoder(records.default_tokenizer())
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [encoder.packed(e.ids) for e in whole]


def test_words_are_encoded_once_whatever_marks_surround_them():
    words, marks = ["Lampe", "été", "naïve", "12"], [".", ",", "!!", ")", "?", ";"]
    encoder = records.PieceEncoder(records.default_tokenizer())
    encoder.encode([f"{mark}{word}{mark} {word}{other}" for word in words for mark in marks for other in marks])
    # Each word with and without a space before it, and each mark.
    assert len(encoder.known) <= 2 * len(words) + len(marks)


def test_records_hold_every_document_in_order(spark, odd_docs, no_docs):
    folder = Path(tempfile.mkdtemp(prefix="records-"))
    index = records.write_records(odd_docs, f"file://{folder}", records.default_tokenizer(), bytes_per_file=20_000)
    read = records.read_records(records.with_starts(index), f"file://{folder}", 3).collect()
    tokenizer = records.PieceEncoder(records.default_tokenizer()).tokenizer
    expected = Counter(
        (r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0) for r in odd_docs.select("doc_id", "text").collect()
    )
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in read) == expected
    at = 0
    for r in sorted(read, key=lambda r: r.start):
        assert r.start == at
        at += r.n_ids
    ids = [-1 if r.doc_id is None else r.doc_id for r in sorted(read, key=lambda r: r.start)]
    assert ids == sorted(ids)
    # Shuffled reads of some rows give the same ids.
    some = records.read_records(index.where("doc_id > 12").orderBy(F.rand(1)), f"file://{folder}")
    assert {r.doc_id: r.ids for r in some.collect()} == {r.doc_id: r.ids for r in read if (r.doc_id or 0) > 12}
    empty = records.write_records(no_docs, f"file://{tempfile.mkdtemp(prefix='records-')}", records.default_tokenizer())
    assert empty.collect() == []


def test_damaged_records_are_refused():
    data, _ = records.framed([b"abcd", b"", b"ef"])
    assert records.unframed(data) == [b"abcd", b"", b"ef"]
    for broken in (data[:-1], data[:13] + b"x" + data[14:], b"\1" + data[1:], data[:-1] + b"\0"):
        with pytest.raises(ValueError):
            records.unframed(broken)


# -- conversation repair -----------------------------------------------------------------
def cheapest_repair(turns):
    """Least (cost, edits) over all ways to repair (role, text, fault) turns, and the result."""
    ways, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(ways)
        if at == len(turns) and state in (0, 3):
            return cost, edits, out
        if (at, state) in done:
            continue
        done.add((at, state))
        role, after = ("assistant", 3) if state == 2 else ("user", 2)
        heapq.heappush(ways, (cost + 5, edits + "I", at, after, (*out, (role, ""))))
        if at < len(turns):
            own, text, fault = turns[at]
            heapq.heappush(ways, (cost + 2, edits + "D", at + 1, state, out))
            if fault in ("none", "truncated"):
                paid = cost + 5 * (fault == "truncated")
                heapq.heappush(ways, (paid + 1, edits + "R", at + 1, after, (*out, (role, text))))
                if own[:1] == role[0]:
                    heapq.heappush(ways, (paid, edits + "K", at + 1, after, (*out, (own, text))))
                elif own[:1] == "s" and state == 0:
                    heapq.heappush(ways, (paid, edits + "K", at + 1, 1, (*out, (own, text))))


def fault_of(role, text, seen):
    visible = text.strip(" \t\n\r\f\v")
    return "blank" if not visible else "duplicate" if (role, text) in seen else "none" if visible[-1] in ".!?" else "truncated"


def test_repairs_are_the_cheapest(spark):
    chance = random.Random(6)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Yes.", "No!", "Why?", "and so", " ", None, "Ok.\n", "é."]
    rows = [
        (conv, chance.choice([None, *range(12)]), chance.choice(roles), chance.choice(texts) if i % 3 else f"Turn {i}.")
        for conv in range(150) for i in range(chance.randint(0, 12))
    ]
    rows += [(900, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(500)] + [(901, 1, "user", "Same.")] * 9000
    rows += [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("other"))
    ids = spark.range(150).union(spark.range(900, 903)).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: r for r in repair.repair_report(turns, ids).collect()}
    assert found.keys() == {*range(150), 900, 901, 902}
    for conv, r in found.items():
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        seen, judged = set(), []
        for *_, role, text in own:
            judged.append((role, text, fault_of(role, text, seen)))
            seen.add((role, text))
        cost, edits, out = cheapest_repair(judged)
        joined = "\n".join(f"{role}:{text}" for role, text in out)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, hashlib.sha256(joined.encode()).hexdigest())
        counts = Counter(fault for *_, fault in judged)
        assert (r.blank, r.duplicate, r.truncated) == (counts["blank"], counts["duplicate"], counts["truncated"])
        numbers = {t for known, t, *_ in own if known}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    assert repair.repair_report(turns.limit(0), ids.limit(0)).collect() == []


# -- spelling variants --------------------------------------------------------------------
def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_variants_match_all_pairs(spark, odd_docs, no_docs):
    chance = random.Random(7)
    words = {"".join(chance.choices("aeirsé", k=chance.randint(5, 7))): chance.choice([1, 2, 5, 9, 40, 300]) for _ in range(700)}
    words |= {"receive": 500, "recieve": 90, "receve": 60, "receves": 7, "Aeiräß": 8}
    long = "".join(chance.choices("abcde", k=60))
    for length in (39, 40, 41, 60):  # Neighbours on both sides of the length at which the search changes.
        word = long[:length]
        words |= {word: 50, word[:-1]: 4, word[:5] + "z" + word[6:]: 3, word[:20] + "z" + word[21:]: 6, word[1:]: 9}
    texts = [f"{w.title() if i % 2 else w}, " * n for i, (w, n) in enumerate(words.items())] + [None, "", "1 2 3"]
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    found = {r.word: tuple(r) for r in spelling.spelling_variants(docs, min_count=3).collect()}
    counts = Counter()
    for i, (w, n) in enumerate(words.items()):
        shown = w.title() if i % 2 else w
        counts["".join(c.lower() if c.isascii() else c for c in shown)] += n
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 3}
    others = {w: [o for o in counts if near(w, o)] for w in counts}
    best = {w: min(own, key=lambda o: (-counts[o], o)) for w, own in others.items() if own}
    forms = {w: form for w, form in best.items() if counts[form] >= 5 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    assert found == {w: (w, forms.get(w), root(w), n, len(others[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert any(root(w) != form for w, form in forms.items())
    assert "x" * 100_000 in {r.word for r in spelling.spelling_variants(odd_docs, min_chars=2, min_count=1).collect()}
    assert spelling.spelling_variants(no_docs).collect() == []
