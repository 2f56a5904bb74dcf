"""Ranked search and clustering against brute force, toxicity against held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import queries, toxicity
from starforge.llm.clustering import candidates, cluster_vectors, hilbert_keys
from starforge.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    n = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    held_by = Counter(term for _, c in counts for term in c)
    asked: dict[int, set] = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in asked.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held_by[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            scores += [(-score, doc)] if score else []
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 50])
def test_best_documents(spark, top):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(60)] + ["é", "ÑÑ", "日本", "B2b", "a_b", "x y"]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=weights / weights.sum())) for _ in range(400)]
    docs = [*enumerate(texts), (400, None), (401, ""), (402, "?! _"), (403, texts[0]), (403, texts[0]), (None, texts[1]),
            (-7, "W0 " * 5000 + "w50")]
    items = [(k, texts[k] + " unseen") for k in range(0, 400, 40)] + [(1, None), (2, "w59"), (2, "W58"), (None, "w1"), (3, "w0"), (-4, "?")]
    got = best_documents(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int"),
                         spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, doc_id int"), top)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, top)


def test_best_documents_of_nothing(spark):
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert best_documents(some.limit(0), items).count() == 0
    assert best_documents(some, items.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours():
    for axes, bits in ((2, 5), (3, 3), (4, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(points, bits)
        assert sorted(keys.tolist()) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def clustered(rows: list[tuple], count: int) -> list[tuple]:
    kept = [(k, np.floor(256 * np.array(v, float)).astype(int)) for k, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"2:{k}".encode()).hexdigest(), v.tolist()) for k, v in kept if k is not None)[:count]
    centroids, vectors = np.array([v for _, v in first]), np.stack([v for _, v in kept])
    for turn in range(6):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        for k in range(len(centroids) if turn < 5 else 0):
            if (own == k).any():
                centroids[k] = vectors[own == k].sum(axis=0) // (own == k).sum()
    near = distances.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(k, own[i], near[i], near[own == own[i]].sum(), near.sum(), digest[own[i]]) for i, (k, _) in enumerate(kept)]


@pytest.mark.parametrize("size", [5, 900])
def test_clusters(spark, size):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 64))
    vectors = (centres[rng.integers(0, 12, size)] + 0.05 * rng.normal(size=(size, 64))).astype(np.float32).tolist()
    rows = [*enumerate(vectors), *[(size + k, vectors[0]) for k in range(300)], (-1, None), (-2, []), (-3, vectors[1][:63]),
            (-4, [None, *vectors[1][1:]]), (-5, [math.nan, *vectors[1][1:]]), (-6, [-math.inf, *vectors[1][1:]]),
            (None, vectors[2]), (3, vectors[3])]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, cluster int")
    got = [tuple(row) for row in cluster_vectors(frame).collect()]
    assert sorted(got, key=str) == sorted(clustered(rows, 40), key=str)
    assert cluster_vectors(frame.limit(0)).count() == 0


def test_boxes_rule_out_far_centroids():
    rng = np.random.default_rng(9)
    centroids = rng.integers(-500, 500, (40, 64))
    for k in range(40):
        block = centroids[k] + rng.integers(-60, 60, (50, 64))
        near = candidates(block.min(axis=0), block.max(axis=0), centroids)
        assert len(near) < 10
        assert set(((block[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)) <= set(near)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = queries.document_toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    toxic = found["toxic"] == 1
    assert found["score"].between(0, 1).all()
    assert (found["predicted"] == found["toxic"]).mean() > 0.92
    ranks = found["score"].rank()
    above = ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2
    assert above / (toxic.sum() * (~toxic).sum()) > 0.9  # a toxic text scores higher than an ordinary one


def test_toxicity_of_odd_texts(spark):
    # Made up: "grok" marks the toxic texts.
    rng = np.random.default_rng(3)
    words = "the a cat dog sat on mat ran to park rain fell old town and by river with green boat".split()
    rows = [(k, " ".join([*rng.choice(words, 20), "grok" if k % 4 == 0 else "and", *rng.choice(words, 9)]), int(k % 4 == 0))
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text", "toxic"), labels.union(labels.limit(50)))
    odd = [None, "", "?!", "grok the cat", "grok the cat", "the cat sat", "grok cat " * 40_000]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    score = [row[0] for row in frame.select(model.score(frame["text"]), "doc_id").orderBy("doc_id").collect()]
    assert score[0] == score[1] == score[2] and 0 < score[0] < 0.5
    assert score[3] == score[4] > 0.5 > score[5] and score[6] > 0.5
    for model in (toxicity.train(docs.limit(0), labels), toxicity.train(docs, labels.limit(0)), toxicity.train(docs, labels.where("toxic = 0"))):
        assert len({row[0] for row in frame.select(model.score(frame["text"])).collect()}) == 1


def test_every_frequent_expression_has_a_ratio(spark):
    n = 1_100_000  # each occurs in ten ordinary or ten toxic texts
    many = 10 * toxicity.UNIT
    counts = spark.range(n).selectExpr("0 as kind", "id as stem", "10L as texts", f"{many}L * (id % 2) as ordinary",
                                       f"{many}L * (1 - id % 2) as toxic")
    keys, ratios = toxicity._ratios(counts, 1)
    assert len(keys) == n and (ratios > 0).sum() == (ratios < 0).sum() == n // 2


def test_expressions_end_with_their_text():
    texts = [b"Ab", b"c abcdefghij ab", b"", b"x1y"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    rows, stems, _ = toxicity.expressions(data, offsets)
    found = {(int(r), int(s).to_bytes(8, "big").rstrip(b"\0")) for r, s in zip(rows, stems, strict=True)}
    assert found == {(0, b"ab"), (1, b"c"), (1, b"abcdefgh"), (1, b"ab"), (3, b"x"), (3, b"y")}
