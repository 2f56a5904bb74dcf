"""Each stage of the corpus pipeline on small tables, and all of them in a row."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from starforge.llm.byte_pairs import BytePairCodec

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int"
ITEM = "Which river runs past the oldest mill of the valley before it meets the sea ? It is the Green Water ."
rng = np.random.default_rng(3)


def prose(words: int) -> str:
    return " ".join(f"the{k}" for k in rng.integers(0, 1 << 40, words))


LONG, OTHER, SHARED = prose(300), prose(300), prose(60)
# Made up: null, empty and blank texts, copies, a near copy, a shared passage, and a copied benchmark item.
TEXTS = {1: None, 2: "", 3: " \n", 4: LONG, 5: LONG, 6: LONG + " end", 7: f"{OTHER} {SHARED}", 8: f"{SHARED} {prose(300)}",
         9: f"{prose(50)} {ITEM.upper()} {prose(50)}", 10: "short", 11: prose(20_000)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, t, "en", None, None, 0) for k, t in TEXTS.items()], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def after(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name != "token ids":
        assert out.columns == corpus_pipeline.COLUMNS
    return {row["doc_id"]: row for row in out.collect()}


def test_language_stage_drops_texts_in_no_language(spark, folder):
    assert set(after(spark, folder, "language")) == set(TEXTS) - {1, 2, 3}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, folder):
    assert set(after(spark, folder, "near duplicates")) == set(TEXTS) - {5, 6}


def test_repeated_span_stage_keeps_the_first_occurrence(spark, folder):
    rows = after(spark, folder, "repeated spans")
    assert set(rows) == set(TEXTS) - {1, 2, 3, 5}
    assert rows[7]["text"] == TEXTS[7] and SHARED not in rows[8]["text"] and rows[8]["n_chars"] == len(rows[8]["text"])


def test_leak_stage_drops_documents_with_an_item(spark, folder):
    assert set(after(spark, folder, "benchmark leaks")) == set(TEXTS) - {9}


def test_token_stage_is_reversible(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.encode_texts(spark, docs, folder)
    for row in out.withColumn("back", BytePairCodec(spark).decode(out["token_ids"])).collect():
        assert bytes(row["back"]).decode() == (TEXTS[row["doc_id"]] or "") and row["n_tokens"] * 4 == len(row["token_ids"])


def test_all_stages_in_a_row(spark, folder, tmp_path):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row["doc_id"] for row in rows} == {4, 7, 8, 10, 11}
    empty = str(tmp_path)
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").limit(0).write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_all_stages_on_given_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert 0 < kept.count() <= docs.count() and kept.select("doc_id").distinct().count() == kept.count()
