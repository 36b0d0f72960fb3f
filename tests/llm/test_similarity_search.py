from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import fingerprints, neighbours, simhash
from marketlens.llm.edit_embedding import fingerprint, likeness
from marketlens.llm.gray_index import GrayIndex, gray_rank


def components(values: list[int], distance: int) -> list[int]:
    """First index reachable from each value over links of at most ``distance`` bits, by brute force."""
    label = list(range(len(values)))
    while True:
        new = [min(label[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= distance) for a in values]
        if new == label:
            return label
        label = new


def near_values(chance: random.Random, n: int) -> list[int]:
    centres = [chance.getrandbits(64) for _ in range(6)]
    found = {0, 2**64 - 1}
    while len(found) < n:
        value = chance.choice(centres)
        for _ in range(chance.randint(0, 6)):
            value ^= 1 << chance.randrange(64)
        found.add(value)
    return list(found)


def test_gray_index_finds_the_groups_of_brute_force():
    values = np.array(near_values(random.Random(1), 300), dtype=np.uint64)
    groups = np.arange(300) % 3
    order = np.lexsort((gray_rank(values), groups))
    values, groups = values[order], groups[order]
    found = GrayIndex(values, groups).components(4)
    for g in range(3):
        own = np.flatnonzero(groups == g)
        expected = components([int(v) for v in values[own]], 4)
        assert [int(x) for x in found[own]] == [int(own[i]) for i in expected]


@pytest.mark.parametrize("cell_rows", [simhash.CELL_ROWS, 8])
def test_links_connect_the_groups_of_brute_force(spark, cell_rows):
    values = sorted(near_values(random.Random(2), 250))
    signed = {v: int(np.uint64(v).astype(np.int64)) for v in values}
    links = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in signed.values()], "fp long"), 4, cell_rows).collect()
    at = {x: i for i, x in enumerate(signed.values())}
    label = list(range(len(values)))
    for _ in range(len(values)):
        for link in links:
            label[at[link.fp]] = label[at[link.linked]] = min(label[at[link.fp]], label[at[link.linked]])
    assert label == components(values, 4)


def test_simhash_is_the_majority_of_its_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e \xc3\x89")]
    majority = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.simhash("A b\tC  d\ne É") == majority
    assert simhash.simhash("one Two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_one_of_each_group_stays_once(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text), (1, text), (1, text), (2, text.upper()), (9, "alone")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [1, 9]


def test_neighbours_match_brute_force(spark):
    chance = np.random.default_rng(4)
    vectors = np.repeat(chance.normal(size=(8, 16)), 60, axis=0) + chance.normal(size=(480, 16)) / 2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(500 + i, rows[0][1]) for i in range(30)]  # copies of one vector
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("other"))
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 530, 50):
        if query < 480 or query == 500:
            own = np.array(dict(rows)[query])
            exact = sorted((float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in rows if i != query)[:10]
            assert len(found[query]) == 10
            assert [s for _, s in found[query]] == sorted(s for _, s in found[query])
            hits += len({i for i, _ in found[query]} & {i for _, i in exact})
    assert len(found) == 11 and hits >= 0.95 * 110
    assert [i for i, _ in found[0]] == list(range(500, 510))


def test_neighbours_within_a_large_group_of_near_copies(spark):
    chance = np.random.default_rng(7)
    centre = chance.normal(size=64)
    vectors = (centre / np.linalg.norm(centre) + chance.normal(size=(4000, 64)) * 1e-4).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 40 == 0).collect()
    hits = 0
    for query in range(0, 4000, 40):
        distances = ((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1)
        nearest = set(np.argsort(distances)[1:11].tolist())
        hits += len(nearest & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 1000


def test_few_vectors_give_all_others(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in rows] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).collect() == []


def test_likeness_follows_the_edits():
    chance = random.Random(5)
    few, half, none = [], [], []
    for _ in range(40):
        text, other = ("".join(chance.choices("abcdefghij klmnop", k=4000)) for _ in range(2))
        a, b, c = sorted(chance.sample(range(4000), 3))
        edited = text[:a] + "X" + text[a:b] + text[b + 1 : c] + "Y" + text[c + 1 :]
        assert fingerprint(text) == fingerprint("".join(text)) and likeness(fingerprint(text), fingerprint(text)) == 1
        few.append(likeness(fingerprint(text), fingerprint(edited)))
        half.append(likeness(fingerprint(text), fingerprint(text[:2000] + other[:2000])))
        none.append(likeness(fingerprint(text), fingerprint(other)))
    assert np.median(few) > 0.9 and np.mean(few) > 0.8
    assert np.mean(half) == pytest.approx(0.5, abs=0.05)
    assert np.mean(none) < 0.05


def test_copies_with_few_edits_are_grouped(spark):
    chance = random.Random(6)
    rows = []
    for family in range(30):
        text = "".join(chance.choices("abcdefghij klmnop", k=chance.choice((900, 1020, 1030, 5000))))
        for copy in range(6):
            at = chance.randrange(len(text) // 2, len(text))
            rows.append((family * 10 + copy, text[:at] + "XY"[: copy % 3] + text[at + copy % 2 :]))
    rows += [(1000, None), (1001, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in fingerprints.near_copies(docs).collect()}
    assert groups[1000] == groups[1001] == groups[None] == 1000
    copies = [(i, g) for i, g in groups.items() if i is not None and i < 1000]
    assert all(g // 10 == i // 10 for i, g in copies)
    assert np.mean([g == i // 10 * 10 for i, g in copies]) > 0.95
