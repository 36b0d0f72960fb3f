"""Find licence notices in documents.

Texts and licence templates are normalised to lower-case words. A passage matches a
template when the Dice coefficient of their sets of word bigrams reaches a
threshold: twice the bigrams they share over the sum of both sizes. That bounds
the size of passages worth comparing, and how many of a template's bigrams must lie
that close together; most templates drop out of most documents by these bounds.

Notices of different licences can differ in a single word. So the words that tell
licences apart, such as version numbers and "NonCommercial", must agree as well.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

THRESHOLD = 0.8

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu_header(work: str, name: str, version: str) -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
        "your option) any later version."
    )


# Terms of the Creative Commons licences, and what their versions are called.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _creative_commons() -> dict[str, list[str]]:
    return {
        f"CC-{short}-{version}": [
            f"Licensed under CC {short} {version}.",
            f"This work is licensed under a Creative Commons {terms} {version} {kind} License.",
            f"This work is licensed under the Creative Commons {terms} {version} License.",
        ]
        for short, terms in _CC_TERMS.items() for version, kind in _CC_VERSIONS.items()
    }


# Notices by which works name their licence, and the texts of short licences, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _gnu_header("program", "Affero General", "3"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is '
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD_START + _BSD_END],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", _BSD_START + _BSD_NAMES + _BSD_END],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu_header("program", "General", "2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu_header("program", "General", "3"),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": [_gnu_header("library", "Library General", "2")],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _gnu_header("library", "Lesser General", "2.1"),
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _gnu_header("library", "Lesser General", "3"),
        _gnu_header("program", "Lesser General", "3"),
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so.",
    ],
    "MPL-1.1": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    **_creative_commons(),
}
for _name, _notices in TEMPLATES.items():
    _notices.append(f"SPDX-License-Identifier: {_name}")

# Words that tell licences apart; so does the word after "GNU".
TERMS = {
    "agpl", "apache", "bsd", "cc0", "eclipse", "epl", "gpl", "isc", "lgpl", "mit", "mozilla", "mpl", "nc", "nd",
    "noncommercial", "noderivatives", "sa", "sharealike", "unlicense",
}
# Words that a version number follows, besides those terms.
VERSION_FOLLOWS = {"attribution", "by", "license", "v", "version"}

NOTICES = "array<struct<license: string, score: double, first_word: long, n_words: long>>"


def normalised_words(text: str) -> list[str]:
    """Lower-case words without punctuation, with one spelling of licence and of the terms that are also written apart."""
    text = text.lower().replace("licence", "license").replace("noderivs", "noderivatives")
    text = re.sub(r"\b(non|no|share)-(?=commercial|deriv|alike)", r"\1", text)
    return re.findall(r"\bv(?=\d)|\w+", text)


def deciding_terms(words: Sequence[str]) -> set[str]:
    """The terms and version numbers that words name; 2.0 is 2."""
    found, version, before = set(), "", ""
    for word in [*words, ""]:
        if word.isdigit() and (version or before in TERMS or before in VERSION_FOLLOWS):
            version += f".{word}" if version else word
        else:
            if version:
                found.add(version.removesuffix(".0"))
            version = ""
            if word in TERMS or before == "gnu":
                found.add(word)
        before = word
    return found


class TemplateIndex:
    """Licence templates as sets of word bigrams."""

    def __init__(self, templates: Mapping[str, list[str]], threshold: float):
        self.threshold = threshold
        self.names: list[str] = []
        self.sizes: list[int] = []
        self.terms: list[set[str]] = []
        self.holders: dict[tuple[str, str], list[int]] = {}
        for name in sorted(templates):
            for template in templates[name]:
                words = normalised_words(template)
                bigrams = set(zip(words, words[1:]))
                for bigram in bigrams:
                    self.holders.setdefault(bigram, []).append(len(self.names))
                self.names.append(name)
                self.sizes.append(len(bigrams))
                self.terms.append(deciding_terms(words))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, score, first word, number of words) of the notices in a text, in their order.

        Of overlapping matches the best counts; ties go to the longer, then to the
        licence first in the alphabet.
        """
        words = normalised_words(text)
        places: dict[int, list[int]] = {}
        bigrams = list(zip(words, words[1:]))
        for place, bigram in enumerate(bigrams):
            if bigram in self.holders:
                for template in self.holders[bigram]:
                    places.setdefault(template, []).append(place)
        found = [match for template, at in places.items() for match in self._matches(template, at, bigrams, words)]
        found.sort(key=lambda m: (-m[1], -m[3], m[0], m[2]))
        taken = np.zeros(len(words) if found else 0, dtype=bool)
        kept = []
        for match in found:
            span = slice(match[2], match[2] + match[3])
            if not taken[span].any():
                taken[span] = True
                kept.append(match)
        return sorted(kept, key=lambda m: m[2])

    def _agrees(self, template: int, words: Sequence[str], start: int, end: int) -> bool:
        """Whether a passage, with the rest of a version number it ends in, names the template's terms."""
        while end < len(words) and words[end].isdigit():
            end += 1
        return deciding_terms(words[start:end]) == self.terms[template]

    def _matches(self, template: int, places: list[int], bigrams: list, words: Sequence[str]) -> list[tuple[str, float, int, int]]:
        """The best passage from each place on that matches the template."""
        size, t = self.sizes[template], self.threshold
        fewest, widest = int(np.ceil(size * t / (2 - t) - 1e-9)), int(size * (2 - t) / t + 1e-9)
        if len(places) < fewest:
            return []
        at = np.array(places)
        # A passage starts where enough of the template's bigrams follow within the widest size.
        starts = np.flatnonzero(at[fewest - 1 :] - at[: len(at) - fewest + 1] < widest)
        matches = []
        for i in starts.tolist():
            shared, passage, best = set(), set(), None
            place = places[i]
            for end in places[i : i + np.searchsorted(at[i:], at[i] + 2 * widest)]:
                passage.update(bigrams[place : end + 1])
                place = end + 1
                if len(passage) > widest:
                    break
                shared.add(bigrams[end])
                score = 2 * len(shared) / (len(passage) + size)
                if score >= t and (best is None or score > best[1]) and self._agrees(template, words, places[i], end + 2):
                    best = (self.names[template], score, places[i], end + 2 - places[i])
            if best:
                matches.append(best)
        return matches


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """(doc_id, license, score, notices) for every row of ``docs`` (doc_id, text).

    ``notices`` lists every notice found, in the order of the text. ``license`` and
    ``score`` are those of the best one, the first of equals; both are null where
    there is none, as in null and empty texts. Repeated rows stay, and other
    columns are ignored.
    """
    templates = dict(templates)

    @F.pandas_udf(f"notices {NOTICES}")
    def find(texts: pd.Series) -> pd.DataFrame:
        search = TemplateIndex(templates, threshold)
        return pd.DataFrame({"notices": [search.find(t or "") for t in texts]})

    best = F.array_max("notices.score")
    return (
        docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.notices")
        .withColumn("best", F.get(F.filter("notices", lambda n: n["score"] == best), F.lit(0)))
        .select("doc_id", F.col("best.license").alias("license"), F.col("best.score").alias("score"), "notices")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document of a tables folder."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
