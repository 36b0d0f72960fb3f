"""Every document operator gives each awkward row its defined result, and an empty table an empty one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.llm import bpe, fingerprints, language, licenses, lm, mixing, simhash, toxicity


def labels_of(docs):
    return docs.where("doc_id > 4").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).distinct()


OPERATORS = {
    "licences": licenses.scan_licenses,
    "encoding": lambda docs: bpe.encoding_digests(docs, bpe.default_vocabulary()),
    "mixing": mixing.mix_sizes,
    "language model": lambda docs: lm.score_documents(docs, docs),
    "toxicity": lambda docs: toxicity.predict_toxicity(docs, labels_of(docs)),
    "languages": language.predict_languages,
    "near duplicates": simhash.near_duplicates,
    "fingerprints": lambda docs: fingerprints.compare_versions(
        docs.withColumn("edited_text", F.col("text")).withColumn("next_id", F.lit(1))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(name, odd_docs, no_docs):
    ids = sorted((r.doc_id for r in odd_docs.select("doc_id").collect()), key=str)
    assert sorted((r.doc_id for r in OPERATORS[name](odd_docs).collect()), key=str) == ids
    assert OPERATORS[name](no_docs).collect() == []


def test_defined_results(odd_docs):
    groups = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert {groups[i].fingerprint for i in (1, 2, 3)} == {"0" * 16}
    assert {groups[i].component_id for i in (1, 2, 3)} == {1}
    found = {r.doc_id: r for r in language.predict_languages(odd_docs).collect()}
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (1, 2, 3, 4))
    mixed = {r.doc_id: r for r in mixing.mix_sizes(odd_docs).collect()}
    assert all((mixed[i]["size"], mixed[i].taken) == (0, 0) for i in (1, 2, 3))
    scored = {r.doc_id: r for r in lm.score_documents(odd_docs, odd_docs).collect()}
    assert scored[1].n_tokens == 1 and scored[1].score == scored[2].score == scored[3].score
