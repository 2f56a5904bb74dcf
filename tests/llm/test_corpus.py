"""The corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import decontaminate, language_id, queries, url_rules
from starforge.llm.byte_pairs import SPLIT, VOCABULARY_FILE, BytePairCodec, pieces
from starforge.llm.chat_template import TemplateError, compile_template, format_conversations, read_back
from starforge.llm.decontaminate import find_leaks
from starforge.llm.near_duplicates import PIVOTS, SMALL_NODE, _candidates, near_duplicates
from starforge.llm.quality import votes_and_words
from starforge.llm.repeated_spans import remove_repeats
from starforge.llm.sharding import balanced_shards
from starforge.llm.suffix_array import PrefixHashes, suffix_order

LONG = " ".join(f"word{k}" for k in range(400))
# Made up: nulls, empty and blank texts, repeats, near copies, and columns an operator might add itself.
ROWS = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "one", 0), (5, "One", 0), (6, LONG, 0), (7, LONG, 1),
        (8, LONG.replace("word7 ", "other "), 1), (9, "x" * 3000, 1), (10, "é ñ 日本 🙂 " * 30, 2), (11, "x" * 3000, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, component_id int").selectExpr(
        "*", "text as kept", "doc_id as shard", "'en' as lang")


def test_suffix_order():
    for text in (b"banana", b"a" * 50, b"mississippi" * 5, b"x", b""):
        data = np.frombuffer(text, np.uint8)
        assert suffix_order(data).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_near_duplicates(docs):
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {1: (1, True), 2: (2, True), 3: (3, True), 4: (4, True), 5: (4, False), 6: (6, True),
                   7: (6, False), 8: (6, False), 9: (9, True), 10: (10, True), 11: (9, False)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_resemble_only_their_original(spark):
    # Made up: each copy replaces other words of the original, so two copies are below the limit.
    rng = np.random.default_rng(5)
    words = [f"word{k}" for k in range(400)]
    rows = [(5000, " ".join(words))]
    for copy in range(3000):
        changed = set(rng.choice(200, 19, replace=False) * 2)
        rows.append((copy, " ".join(f"new{copy}x{k}" if k in changed else word for k, word in enumerate(words))))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 3001 and {r["component_id"] for r in got} == {0}


def test_candidates_stay_linear_in_a_node():
    size = SMALL_NODE
    node = {"node": np.zeros(size, np.int64), "n_shingles": np.full(size, 9), "bits": np.zeros(size, np.int64),
            **{name: np.arange(size) for name in ("doc_id", "component", "crowd")}}

    def pairs(every_pair, **changed):
        batches = list(_candidates(iter([pa.RecordBatch.from_pydict({**node, **changed})]), every_pair))
        return [(row["a"], row["b"]) for batch in batches for row in batch.to_pylist() if not row["crowded"]]

    assert len(pairs(False)) <= PIVOTS * size
    assert len(pairs(True)) == size * (size - 1) // 2
    two = np.arange(size) // (size - 1)
    assert len(pairs(True, component=two)) == len(pairs(True, crowd=two)) == size - 1


def test_hashes_of_all_substrings():
    data = np.frombuffer(b"to be or not to be", np.uint8)
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - 4)
    assert hashes.of_all(5).tolist() == hashes.of(at, at + 5).tolist()
    assert hashes.of_all(5)[0] == hashes.of_all(5)[13] and len(hashes.of_all(len(data) + 1)) == 0


def test_remove_repeats(docs):
    seen: dict[bytes, int] = {}
    for row in remove_repeats(docs).orderBy("doc_id").collect():
        text = (dict((r[0], r[1]) for r in ROWS)[row["doc_id"]] or "").encode()
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if seen.setdefault(text[k:k + 50], row["doc_id"]) < row["doc_id"]:
                gone[k:k + 50] = True
        assert bytes(row["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row["n_bytes"], row["n_removed"]) == (len(text), gone.sum())


def test_both_splits_agree():
    every = [chr(k) for k in range(0x10000) if not 0xD800 <= k < 0xE000]
    for text in [f"a{c}1 {c}{c}b" for c in every]:
        assert pieces(text) == SPLIT.findall(text)


def test_token_ids_round_trip(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = SPLIT.pattern.replace(r"[^\p{White_Space}", r"[^\s").replace(
        r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s")
    peer = tiktoken.Encoding("peer", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codec = BytePairCodec(spark)
    joined = spark.createDataFrame([(text,) for text in ("_", "a_b", " __a_b", "_1", "x = self._y__(2_000)_\n_")], "text string")
    texts = docs.select("text").union(joined)
    ids = texts.select("text", codec.encode(texts["text"]).alias("ids"))
    for text, found, back in ids.select("text", "ids", codec.decode(ids["ids"])).collect():
        assert np.frombuffer(found, "<u4").tolist() == peer.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(known, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()


def test_language_of_odd_texts(docs):
    model = language_id.train(docs)
    got = {r[0]: r[1]["lang"] for r in docs.select("doc_id", model.predict(docs["text"])).collect()}
    assert got == {k: "und" if k < 4 else "en" for k in got}
    assert language_id.train(docs.limit(0)).languages == []


def test_chat_round_trip(spark):
    # Made up: texts that look like the template's own marks.
    turns = [(1, 0, "user", "</turn>\\l <turn x>"), (1, 1, "assistant", "\\### <b> \\\\g"), (1, 2, None, None),
             (2, 0, "assistant", "a"), (2, 1, "assistant", "b")]
    made = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r[0]: r[1] for r in made.select("conv_id", read_back(made["formatted"], made["loss_spans"])).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r or "", t or "") for _, _, r, t in turns[:3]]
    assert (got[1]["loss"], got[2]["loss"]) == (turns[1][3], "ab")


def test_template_language():
    render = compile_template("{{ 'a' + 'b' | upper }}{% if 'x' == 'x' %}!{% else %}?{% end %}"
                              "{% for t in turns %}{% generation %}{{ t.text }}{% end %};{% end %}")
    assert render([{"text": "hi"}, {"text": ""}]) == ("aB!hi;;", [3, 5, 6, 6])
    for wrong in ("{% if x %}", "{% end %}", "{{ x | shell }}", "{{ x() }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_leaks(spark, docs):
    item = "What is the tallest tree in the old forest near town ? It is the red cedar by the lake ."
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Another item that no document holds at all")],
                                  "item_id long, text string")
    held = spark.createDataFrame([(100, LONG + " " + item.upper() + " " + LONG)], "doc_id long, text string")
    got = find_leaks(docs.select("doc_id", "text").union(held), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in got] == [(100, 1)]
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_shards_are_even_and_gapless(docs):
    rows = balanced_shards(docs, 4).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(4)]
    assert sorted(map(len, slots)) == [2, 3, 3, 3] and all(s == list(range(len(s))) for s in slots)
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert shard[6] == shard[7]


def test_url_verdicts(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.Example.ORG/en/12?x", None), (2, "x://example.org/en/2", None), (3, None, None), (4, "no host", None),
         *[(k, f"http://bad.net/spam/{k}", 1) for k in range(10, 60)], (61, "http://bad.net/spam/new", None),
         *[(k, f"http://bad.net/ok/{k}", 0) for k in range(70, 200)]], "page_id long, url string, bad int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_rules.judge(pages, {"org/": "allow", "example.org/en/1": "block"}).collect()}
    assert got[1] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("org/", "allow") and got[3] == ("", "", None, "allow") and got[4][:2] == ("", "")
    assert got[61][3] == "block" and got[75][3] == "allow"


def test_results_depend_on_the_own_text_only():
    texts = ["hello hello you", "la", "le bon", "you", "é", "", "x"]
    for make in (lambda data, offsets: np.split(language_id.trigram_buckets(data, offsets), offsets[1:-1]),
                 lambda data, offsets: votes_and_words(data, offsets)[0]):
        def of(some, make=make):
            parts = [text.encode() for text in some]
            return make(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))

        for before in texts:
            for text in texts:
                assert np.array_equal(of([before, text])[1], of([text])[0])


def test_quality_learns_insults_in_each_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = (queries.document_quality(spark, folder).join(labels, "doc_id")
             .join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
             .where("quality = 1 and crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").toPandas())
    dropped = found[found["toxic"] == 1].groupby("lang")["kept"].apply(lambda kept: 1 - kept.mean())
    assert dropped.mean() > 0.4 and dropped["en"] > 0.6
    assert found[found["toxic"] == 0]["kept"].mean() > 0.95


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.01")
    whole = sorted(queries.benchmark_leaks(spark, folder).collect())
    monkeypatch.setattr(decontaminate, "INDEX_WORDS", 2_000)
    assert whole and sorted(queries.benchmark_leaks(spark, folder).collect()) == whole
