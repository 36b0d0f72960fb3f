from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import bpe, chat, licenses, mixing
from tests.llm.conftest import words


@pytest.mark.parametrize("chunk, overlap", [(64, 16), (200, 50)])
def test_chunked_encoding_equals_whole_encoding(spark, chunk, overlap):
    chance = random.Random(1)
    pieces = ["don't", "  ", "\n\n\n", "été", "12345", "!!!", " a", "'ll", "  ", "word", "漢字", "🙂", "<|endoftext|>", "x" * 90, " " * 70]
    texts = ["".join(chance.choices(pieces, k=chance.randint(1, 200))) for _ in range(60)]
    vocabulary = bpe.default_vocabulary()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary, chunk, overlap), vocabulary)
    encoding = bpe._encoding(vocabulary)
    for r in encoded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def test_targets_follow_weights_up_to_the_cap():
    assert mixing.capped_targets([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.capped_targets([10, 0, 1000], [1, 1, 1], 900, 2) == pytest.approx([20, 0, 880])
    assert mixing.capped_targets([], [], 0, 2) == []


def test_sources_come_near_their_targets(spark):
    chance = random.Random(2)
    rows = [(i, " w" * chance.randint(0, 40), chance.choice(["big"] * 5 + ["b", "a", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("taken", F.lit("other"))
    found = mixing.mix_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in ("big", "b", "a", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)
    copies = {r.doc_id: r["count"] for r in mixing.mix_documents(docs).groupBy("doc_id").count().collect()}
    assert all(copies.get(r.doc_id, 0) * r["size"] == r.taken for r in found)
    assert mixing.mix_documents(docs).columns == docs.columns


def test_branches_become_conversations(spark):
    # A made-up thread: 1 has the replies 2 and 3, 3 has the reply 4; 8 and 9 reply to each other.
    rows = [
        (1, 1, None, "user", "Hi", 0.0), (1, 2, 1, "assistant", "No.", 1.0), (1, 3, 1, "assistant", None, 5.0),
        (1, 4, 3, "user", "<|end|> \\ <\\|end|>", 3.0), (1, 8, 9, "user", "a", 9.0), (1, 9, 8, "user", "b", 9.0),
        (2, 1, 77, "system", "alone", None), (None, 1, None, "user", "lost", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.format_reply_trees(messages).withColumn("turns", chat.read_turns(F.col("formatted")))
    by_leaf = {(r.tree_id, r.leaf_id): r for r in found.collect()}
    assert {k: r.branch_rank for k, r in by_leaf.items()} == {(1, 4): 1, (1, 2): 2, (2, 1): 1}
    assert [tuple(t) for t in by_leaf[1, 4].turns] == [("user", "Hi"), ("assistant", ""), ("user", "<|end|> \\ <\\|end|>")]
    best = chat.format_reply_trees(messages, best=1).collect()
    assert sorted((r.tree_id, r.leaf_id) for r in best) == [(1, 4), (2, 1)]
    assert chat.format_reply_trees(messages.limit(0)).collect() == []


def test_formatted_conversations_read_back(spark):
    # Made-up turns full of control strings.
    chance = random.Random(3)
    parts = ["<|turn|>", "<|text|>", "<|end|>", "<\\|end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<", "\\", "|", "$1", "é🙂", "\n", " ok "]
    talks = {c: [(t, chance.choice(["user", "assistant", None]), "".join(chance.choices(parts, k=8))) for t in range(chance.randint(1, 20))] for c in range(80)}
    rows = [(c, *turn) for c, talk in talks.items() for turn in talk]
    for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        talk = talks[r.conv_id]
        trained = "".join(text for _, role, text in talk if role == "assistant")
        assert r.n_turns == len(talk)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role or ''}\n{text}\n" for _, role, text in talk).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_licence_search_matches_every_window():
    index = licenses.TemplateIndex({"X": ["alpha beta gamma delta epsilon zeta"], "Y": ["alpha beta gamma delta other end"]}, 0.8)
    assert index.find("Some words. Alpha, beta: gamma\ndelta epsilon ZETA! More.") == [("X", 1.0, 2, 6)]
    assert [m[0] for m in index.find("alpha beta gamma delta new epsilon zeta")] == []
    chance = random.Random(4)
    template = "alpha beta gamma delta epsilon zeta".split()
    for _ in range(200):
        text = chance.choices([*template, "x"], k=6) + template[: chance.randint(2, 6)] + chance.choices([*template, "x"], k=4)
        best = 0.0
        goal = set(zip(template, template[1:]))
        for i in range(len(text)):
            for j in range(i + 2, len(text) + 1):
                own = set(zip(text[i:j], text[i + 1 : j]))
                best = max(best, 2 * len(own & goal) / (len(own) + len(goal)))
        found = [m[1] for m in index.find(" ".join(text)) if m[0] == "X"]
        assert max(found, default=0.0) == pytest.approx(best if best >= 0.8 else 0.0)


def test_licence_of_a_document(spark):
    docs = spark.createDataFrame([(1, "Intro. Released under the MIT Licence. End"), (2, re.sub("x", "y", "no notice"))], "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()} == {1: "MIT", 2: None}


def test_standard_licence_texts_go_by_their_own_names():
    index = licenses.TemplateIndex(licenses.TEMPLATES, licenses.THRESHOLD)
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
        "any later version."
    )
    texts = {
        "GPL-2.0": header.format("General", "2"), "GPL-3.0": header.format("General", "3"),
        "LGPL-2.1": header.format("Lesser General", "2.1"), "LGPL-3.0": header.format("Lesser General", "3"),
        "AGPL-3.0": header.format("Affero General", "3"),
        "BSD-2-Clause": licenses._BSD_START + licenses._BSD_END,
        "BSD-3-Clause": licenses._BSD_START + licenses._BSD_NAMES.replace("copyright holder", "University") + licenses._BSD_END,
    }
    assert {name: [m[0] for m in index.find("Some words. " + text)] for name, text in texts.items()} == {n: [n] for n in texts}


@pytest.mark.parametrize("notice, name", [
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", "CC-BY-NC-ND-3.0"),
    ("This work is licensed under the Creative Commons Attribution 3.0 License.", "CC-BY-3.0"),
    ("This work is licensed under a Creative Commons Attribution-Share-Alike 3.0 License.", "CC-BY-SA-3.0"),
    ("This work is licensed under a Creative Commons Attribution 5.0 International License.", None),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
    ("This work is licensed under the GNU General Public License, version 3.0.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 4.", None),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.", "MPL-1.1"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
    ("// SPDX-License-Identifier: MIT\nint main", "MIT"),
    ("SPDX-License-Identifier: MIT-0", None),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
    ("SPDX-License-Identifier: Zlib", None),
    ("All of this program and the accompanying materials are made available under the terms of the Eclipse Public "
     "License v2.0 which is available at a web page", "EPL-2.0"),
])
def test_terms_and_versions_decide_between_alike_notices(notice, name):
    found = licenses.TemplateIndex(licenses.TEMPLATES, licenses.THRESHOLD).find(f"Some words before. {notice} And after.")
    assert [m[0] for m in found] == ([name] if name else [])


def test_every_template_goes_by_its_own_name():
    index = licenses.TemplateIndex(licenses.TEMPLATES, licenses.THRESHOLD)
    for name, notices in licenses.TEMPLATES.items():
        for notice in notices:
            assert [m[0] for m in index.find(notice)] == [name], notice


def test_drawn_documents_are_first_in_the_pareto_order(spark):
    chance = random.Random(7)
    rows = [(i, " w" * int(chance.paretovariate(0.7)), chance.choice(["big"] * 5 + ["b", "a", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in mixing.mix_sizes(docs).collect()}
    numbers = {r.doc_id: r.u for r in docs.select("doc_id", mixing.random_number().alias("u")).collect()}
    unequal = 0
    for source in ("big", "b", "a", None):
        own = [found[i] for i, _, s in rows if s == source]
        target, low, high = own[0].target, 0.0, 1e6
        for _ in range(200):  # The factor by which the expected words are the target.
            factor = (low + high) / 2
            copies = {r.doc_id: min(2.0, factor * 2 ** (0.25 * (r["size"].bit_length() - 1))) for r in own}
            low, high = (low, factor) if sum(copies[r.doc_id] * r["size"] for r in own) > target else (factor, high)
        unequal += len(set(copies.values())) > 1
        taken = {r.doc_id: int(copies[r.doc_id] + 1e-9) for r in own}
        words = sum(taken[r.doc_id] * r["size"] for r in own)

        def odds(r):
            u, p = numbers[r.doc_id], copies[r.doc_id] - taken[r.doc_id]
            return u / (1 - u) * (1 - p) / p

        for r in sorted((r for r in own if copies[r.doc_id] - taken[r.doc_id] > 1e-9), key=odds):
            if words + r["size"] / 2 > target:
                break
            taken[r.doc_id] += 1
            words += r["size"]
        assert {r.doc_id: r.taken for r in own} == {r.doc_id: taken[r.doc_id] * r["size"] for r in own}
    assert unequal
