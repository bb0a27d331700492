"""The corpus pipeline over small documents made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from isobar.llm.packing import pack_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n_lines string, copy string"


@pytest.fixture(scope="module")
def documents(spark):
    def build(texts):
        # The last three columns are named as columns that the operators add.
        data = [(k, t, None if k % 3 else "en", "ab"[k % 2], len(t or ""), "S", "L", "C") for k, t in texts]
        return spark.createDataFrame(data, SCHEMA)

    return build


def _text(name: str, words: int = 60) -> str:
    return " ".join(f"{name}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(words))


def test_one_of_each_group_stays_once(spark, documents):
    near = _text("near").rsplit(" ", 1)[0] + " changed"
    docs = documents([(5, _text("near")), (3, near), (3, near), (7, _text("own")), (9, None), (9, None)])
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 7, 9]


def test_stages_keep_columns_that_are_named_as_their_own(spark, documents):
    docs = documents([(k, _text(f"d{k}")) for k in range(8)])
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.source_mix):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns and left.dtypes == docs.dtypes
        assert {(r["size"], r["n_lines"], r["copy"]) for r in left.collect()} == {("S", "L", "C")}


def test_whole_run(spark, documents, tokenizer, tmp_path):
    texts = [(k, _text(f"w{k}", 40 + k)) for k in range(12)]
    odd = [(20, None), (21, ""), (22, "too short"), (23, texts[4][1]), (4, texts[4][1]), (24, "same again " * 200)]
    documents(texts + odd).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    alone = pack_documents(documents(texts), tokenizer("byte_bpe_50k.json"), end_id=0).collect()
    want, got = {r.doc_id: r.ids for r in alone}, Counter(r.doc_id for r in pieces)
    # Odd, rejected and copied texts are gone; the mix takes what is left whole, up to three times.
    assert set(got) <= set(want) and max(got.values()) <= 3
    assert all(r.ids == want[r.doc_id] and np.frombuffer(r.ids, "<u4")[-1] == 0 for r in pieces)


def test_no_documents_give_no_sequences(spark, documents, tmp_path):
    documents([(1, "x")]).where("doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
