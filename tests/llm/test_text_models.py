from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest

from marketlens.llm import language, lm, toxicity
from marketlens.llm.recurrent import END, GROUP, HIDDEN, GatedNetwork
from tests.llm.conftest import words

ALPHABETS = {"en": "abdehinorst", "de": "aeinrstßüök", "fr": "aeilnrstéèu"}


def test_forward_backward_matches_all_paths():
    chance = np.random.default_rng(1)
    scores, moves = chance.normal(size=(4, 2, 3)), chance.normal(size=(3, 3))
    likely, expected_moves = language.forward_backward(scores, np.array([2, 2, 1, 1]), moves)
    counted = np.zeros((3, 3))
    for sequence, length in ((0, 4), (1, 2)):
        weight, share = 0.0, np.zeros((length, 3))
        own = np.zeros((3, 3))
        for path in np.ndindex(*[3] * length):
            w = math.exp(sum(scores[t, sequence, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            weight += w
            for t, s in enumerate(path):
                share[t, s] += w
            for a, b in zip(path, path[1:]):
                own[a, b] += w
        assert likely[:length, sequence] == pytest.approx(share / weight)
        counted += own / weight
    assert expected_moves == pytest.approx(counted)


def test_languages_of_new_and_mixed_texts():
    chance = random.Random(2)
    labelled = [(words(chance, letters, 60), lang) for lang, letters in ALPHABETS.items() for _ in range(60)]
    field = language.LanguageField(sorted(ALPHABETS)).fit(*zip(*labelled))
    new = [(words(chance, letters, 60), lang) for lang, letters in ALPHABETS.items() for _ in range(30)]
    found = field.predict([t for t, _ in new])
    assert np.mean([f[0] == lang for f, (_, lang) in zip(found, new)]) > 0.95
    mixed = words(chance, ALPHABETS["de"], 80) + " " + words(chance, ALPHABETS["fr"], 40)
    (lang, share), = field.predict([mixed])
    assert lang == "de" and 0.5 < share < 0.85


def test_toxic_words_are_told_from_rare_ones(spark):
    # Made-up insults: words that begin with "vrek" or "morl".
    chance = random.Random(3)
    rows = []
    for i in range(600):
        text = words(chance, "abdehinorst", 80).split()
        if i % 5 == 0:
            for _ in range(4):
                text[chance.randrange(80)] = chance.choice(("vrek", "morl")) + chance.choice(("ab", "int", "oda", "es"))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.predict_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in found]) > 0.95


def test_network_slopes_match_differences():
    chance = np.random.default_rng(4)
    network = GatedNetwork(np.ones(80))  # Three groups, the last of them smaller.
    network.parts = [p.astype(float) * 3 for p in network.parts]
    before, after, state = chance.integers(0, 80, (5, 4)), chance.integers(0, 80, (5, 4)), chance.normal(size=(4, HIDDEN))

    def loss() -> float:
        total, now = 0.0, state
        for b, a in zip(before, after):
            now = network._advance(b, now * (b != END)[:, None])[0]
            groups = np.exp(now @ network.parts[2] + network.parts[3])
            classes = np.exp(now @ network.parts[4] + network.parts[5])
            for i, own in enumerate(a):
                group = classes[i, own // GROUP * GROUP : (own // GROUP + 1) * GROUP]
                total -= math.log(groups[i, own // GROUP] / groups[i].sum() * classes[i, own] / group.sum())
        return total / 20

    slopes, _ = network._slopes(before, after, state)
    for part, slope in zip(network.parts, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = part[at]
        part[at] = kept + 1e-5
        high = loss()
        part[at] = kept - 1e-5
        low = loss()
        part[at] = kept
        assert slope[at] == pytest.approx((high - low) / 2e-5, rel=1e-4)


def test_a_sequence_scores_the_same_alone_and_among_others():
    chance = np.random.default_rng(5)
    network = GatedNetwork(np.arange(1, 9))
    sequences = [chance.integers(0, 8, n) for n in (1, 200, 64, 65, 3)]
    together = network.log_likelihoods(sequences)
    assert together == pytest.approx([network.log_likelihoods([s])[0] for s in sequences], rel=1e-5)


def test_model_scores_are_probabilities_and_beat_word_counts(spark):
    chance = random.Random(6)
    lexicons = [words(chance, letters, 80).split() for letters in ALPHABETS.values()]
    rows = [(i, " ".join(chance.choices(lexicons[i % 3], k=60))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned = docs.where("doc_id % 10 != 0")
    found = {r.doc_id: r for r in lm.score_documents(docs, learned).collect()}
    counts = collections.Counter(w for i, t in rows if i % 10 for w in lm.tokens(t))
    total = sum(counts.values())
    for i in (0, 1, 10):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in lm.tokens(rows[i][1]))
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
    new = [found[i] for i in range(0, 900, 10)]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    # The probabilities of all words at one place, the unknown ones of each class included, add up to one.
    model = lm.fit_vocabulary(lm.count_words(learned))
    sizes = np.zeros_like(model.class_counts)
    for word, n in counts.items():
        sizes[model.vocabulary.classes[model.vocabulary[word]]] += n + 0.1
    filled = model.class_counts > 0
    assert (sizes[filled] + 0.1) == pytest.approx(10 ** model.class_log_sizes[filled])


def test_every_document_teaches_the_network(spark):
    docs = spark.createDataFrame([(i, "some words to learn from") for i in range(6)], "doc_id long, text string")
    model = lm.fit_vocabulary(lm.count_words(docs))
    untrained = model.network
    for i in range(6):
        model.network = untrained
        lm.train_network(docs.where(f"doc_id = {i}"), model)
        assert not np.array_equal(model.network.flat(), untrained.flat())


@pytest.mark.parametrize("n", [0, 1, 5, 100_000])
def test_no_learned_value_is_lost(n):
    chance = np.random.default_rng(8)
    keys = np.unique(np.r_[chance.integers(0, 1 << 63, n, dtype=np.uint64), np.arange(min(n, 50), dtype=np.uint64)])
    values = chance.normal(size=len(keys))
    table = toxicity.KeyedValues(keys, values)
    found, known = table.get(keys)
    assert known.all() and found == pytest.approx(values, abs=1e-6)
    found, known = table.get(np.setdiff1d(np.r_[keys + np.uint64(1), np.uint64(1 << 63)], keys))
    assert not known.any() and not found.any()
