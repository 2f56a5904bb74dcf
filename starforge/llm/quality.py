"""A quality classifier taught by overlapping heuristics instead of quality labels.

Simple labellers look at each text and vote good, bad or abstain. Expectation maximisation finds
how far each can be trusted from how they agree, and so gives each pattern of votes a probability
of being good. Those probabilities train a logistic scorer over hashed words and the votes.

Votes are counted by pattern over all documents. The scorer is fitted to a sample of at most
``SAMPLE`` documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import toxicity
from starforge.llm.text_arrays import mix, shingle_hashes, small_batches, text_slices, word_hashes
from starforge.llm.toxicity import ToxicityModel

SAMPLE = 10_000
BUCKETS = 1 << 16
KEEP_ABOVE = 0.5
# Chances of being toxic from which a text counts as insulting, and as very insulting.
INSULTING, VERY_INSULTING = 0.5, 0.9
LABELLERS = ("symbols", "capitals", "stutter", "repetition", "insults", "strong insults", "prose", "varied words")

_SYMBOL, _UPPER, _LETTER = (np.zeros(256, np.int64) for _ in range(3))
_SYMBOL[list(b"!#$%&*+<=>@[\\]^_`{|}~")] = 1
_UPPER[ord("A"):ord("Z") + 1] = 1
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1


def votes_and_words(data: np.ndarray, offsets: np.ndarray,
                    toxic: ToxicityModel | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes (1 good, -1 bad, 0 none) of all labellers, hashes of distinct words, their counts.

    Without a model of ``toxic`` texts the two labellers of insults abstain.
    """
    words, sizes = word_hashes(data, offsets)

    def total(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])

    ends = np.cumsum(sizes)
    letters = np.maximum(total(_LETTER[data], offsets[1:]), 1)
    symbols = total(_SYMBOL[data], offsets[1:]) / np.maximum(np.diff(offsets), 1)
    capitals = total(_UPPER[data], offsets[1:]) / letters
    count = np.maximum(sizes, 1)
    again = np.append(False, words[1:] == words[:-1])[:len(words)]
    again[(ends - sizes)[sizes > 0]] = False  # the word before a text's first one belongs to another text
    stutter = total(again, ends) / count
    distinct, found = shingle_hashes(words, sizes, 1)
    varied = shingle_hashes(words, sizes, 3)[1] / np.maximum(sizes - 2, 1)
    insults = toxic.chance(data, offsets) if toxic else np.zeros(len(sizes))
    clean = (symbols < 0.01) & (capitals < 0.3) & (insults < INSULTING) & (sizes > 0)
    votes = np.stack([
        -(symbols > 0.02).astype(int), -(capitals > 0.5).astype(int), -(stutter > 0.05).astype(int),
        -((varied < 0.7) & (sizes > 10)).astype(int), -(insults >= INSULTING).astype(int), -(insults >= VERY_INSULTING).astype(int),
        (clean & (stutter < 0.02)).astype(int), (clean & (varied > 0.9)).astype(int)], axis=1)
    return votes, distinct, found


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of good for each pattern of votes, by expectation maximisation."""
    good = 1 / (1 + np.exp(-patterns.sum(axis=1)))  # start from the majority
    for _ in range(rounds):
        chance = []
        for weight in (counts * good, counts * (1 - good)):
            # How often a labeller gives each vote, were the text good, and were it bad.
            chance.append([(weight[:, None] * (patterns == vote)).sum(axis=0) + 0.1 for vote in (-1, 0, 1)])
        chance = np.array(chance)
        chance /= chance.sum(axis=1, keepdims=True)
        prior = np.clip((counts * good).sum() / counts.sum(), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + sum(
            np.log(chance[0, patterns[:, k] + 1, k] / chance[1, patterns[:, k] + 1, k]) for k in range(patterns.shape[1]))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def features(votes: np.ndarray, distinct: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and value of all features: its words, of joint length 1, and its votes."""
    text = np.repeat(np.arange(len(found)), found)
    row, labeller = np.nonzero(votes)
    named = mix((labeller * 3 + votes[row, labeller] + 1).astype(np.uint64) + np.uint64(1 << 40))
    return (np.concatenate([text, row]), (np.concatenate([distinct, named]) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([1 / np.sqrt(found[text]), np.ones(len(row))]))


def fit(texts: list[str], patterns: dict[tuple, float], toxic: ToxicityModel | None = None, steps: int = 300) -> np.ndarray:
    """Weights of the logistic scorer; the last one is the bias."""
    weights = np.zeros(BUCKETS + 1)
    parts, target, first = [], [], 0
    for start, end, data, offsets in text_slices(pa.array(texts, pa.string())):
        votes, distinct, found = votes_and_words(data, offsets, toxic)
        row, bucket, value = features(votes, distinct, found)
        parts.append((row + first, bucket, value))
        target += [patterns[tuple(vote)] for vote in votes.tolist()]
        first += end - start
    if not parts:
        return weights
    row, bucket, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    target = np.array(target)
    speed = np.zeros(BUCKETS + 1)
    for _ in range(steps):
        odds = np.bincount(row, weights[bucket] * value, minlength=len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-odds)) - target
        slope = np.append(np.bincount(bucket, error[row] * value, minlength=BUCKETS), error.sum()) / len(target)
        speed = 0.9 * speed - 1.0 * (slope + 1e-5 * weights)
        weights += speed
    return weights


def score_quality(docs: DataFrame, toxic_labels: DataFrame | None = None) -> DataFrame:
    """doc_id, ``score`` (0 to 1, the higher the better) and ``kept`` of every row.

    ``toxic_labels`` (doc_id, toxic: 1 or 0) teach what insults look like in the languages at hand; see
    ``toxicity`` for how many are used. Without them insults count like other words.
    Null texts and texts without words score 0 and are not kept.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    toxic = None if toxic_labels is None else toxicity.train(docs, toxic_labels)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                seen, times = np.unique(votes_and_words(data, offsets, toxic)[0], axis=0, return_counts=True)
                yield pa.RecordBatch.from_pydict({"votes": pa.array(seen.tolist(), pa.list_(pa.int32())), "n": times})

    counted = (docs.mapInArrow(vote, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas())
    patterns = np.array(counted["votes"].tolist(), int).reshape(-1, len(LABELLERS))
    good = trust(patterns, counted["n"].to_numpy(float)) if len(patterns) else np.zeros(0)
    known = dict(zip(map(tuple, patterns.tolist()), good.tolist(), strict=True))
    share = min(1.0, SAMPLE / max(1, counted["n"].sum()))
    sample: pd.DataFrame = (docs.where(F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1 << 20)) < share * (1 << 20))
                            .select("text").limit(2 * SAMPLE).toPandas())
    weights = docs.sparkSession.sparkContext.broadcast(fit(sample["text"].tolist(), known, toxic))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, _, data, offsets in text_slices(texts):
            votes, distinct, found = votes_and_words(data, offsets, toxic)
            row, bucket, value = features(votes, distinct, found)
            odds = np.bincount(row, weights.value[bucket] * value, minlength=len(found)) + weights.value[-1]
            out.append(np.where(found > 0, 1 / (1 + np.exp(-odds)), 0.0))
        return pa.array(np.concatenate(out))

    return docs.select("doc_id", scored("text").alias("score")).withColumn("kept", F.col("score") > KEEP_ABOVE)
