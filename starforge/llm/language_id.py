"""Language identification with error-correcting output codes.

Every language has a codeword, and one binary classifier per bit tells the languages whose
bit is 1 from the others by hashed byte trigrams. A text's mean log-odds per bit are compared
with all codewords: the nearest one under the logistic loss is the prediction, so one wrong
bit is corrected by the rest. If the runner-up is almost as near, the prediction is flagged
as ambiguous.

Training counts the trigrams of all labelled texts in Spark. Only one table of languages by
65,536 trigram buckets reaches the driver, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text_arrays import small_batches, text_slices

BUCKETS = 1 << 16
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
CONTRAST = 2.0
_LETTER_PARTS = np.zeros(256, np.uint32)
_LETTER_PARTS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER_PARTS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER_PARTS[128:] = np.arange(128, 256)


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes up to each position; all but letters count as a gap.

    So does what lies before the start of a text.
    """
    letters = _LETTER_PARTS[data]
    mixed = letters * np.uint32(0x9E3779B1)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back, factor in ((1, np.uint32(0x85EBCA6B)), (2, np.uint32(0xC2B2AE35))):
        before = np.zeros_like(letters)
        before[back:] = letters[:-back]
        for place in range(back):
            at = starts + place
            before[at[at < len(before)]] = 0
        mixed ^= before * factor
    return mixed >> np.uint32(16)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: all ways to split up to six languages, or a fixed
    random code of 31 bits for more."""
    if languages <= 6:
        splits = [s for s in range(1, 1 << max(1, languages - 1))]
        bits = np.array([[s >> k & 1 for s in splits] for k in range(languages)])
    else:
        bits = np.random.default_rng(3).permuted(
            np.tile(np.arange(languages)[:, None] % 2, (1, 31)), axis=0)
    return bits * 2 - 1


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits
    weights: np.ndarray   # buckets x bits: log-odds that the bit is 1

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous``.

        Null texts and texts without a letter are ``und`` with score 0, as is everything if the
        model has seen no language.
        """
        languages, code, weights = self.languages, self.code, self.weights
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("ambiguous"))
        if not languages:
            return nothing

        @F.arrow_udf("struct<lang string, score double, ambiguous boolean>")
        def decoded(texts: pa.Array) -> pa.Array:
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, _, data, offsets in text_slices(texts):
                odds = np.zeros((len(offsets) - 1, code.shape[1]))
                full = np.flatnonzero(np.diff(offsets))
                if len(full):
                    buckets = trigram_buckets(data, offsets)
                    for bit in range(code.shape[1]):  # one at a time, to save memory on long texts
                        odds[full, bit] = np.add.reduceat(weights[:, bit][buckets], offsets[full])
                odds /= np.maximum(np.diff(offsets), 1)[:, None]
                loss = np.log1p(np.exp(-CONTRAST * odds[:, None, :] * code[None])).sum(axis=2)
                share = np.exp(loss.min(axis=1, keepdims=True) - loss)
                share /= share.sum(axis=1, keepdims=True)
                best.append(share.argmax(axis=1))
                scores.append(share.max(axis=1))
            score = np.concatenate(scores)
            return pa.StructArray.from_arrays(
                [pa.array(np.array(languages, object)[np.concatenate(best)], pa.string()),
                 pa.array(score), pa.array(score < AMBIGUOUS_BELOW)], ["lang", "score", "ambiguous"])

        # Marked so that a filter on the result doesn't call it a second time.
        once = decoded.asNondeterministic()
        return F.when(text.rlike(r"\p{L}"), once(text)).otherwise(nothing)


def train(docs: DataFrame) -> LanguageModel:
    """Fit on the columns ``text`` and ``lang``; rows where either is null are left out."""
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for start, _, data, offsets in text_slices(batch.column("text")):
                buckets = trigram_buckets(data, offsets)
                for lang in set(languages[start:start + len(offsets) - 1]):
                    chosen = np.array([x == lang for x in languages[start:start + len(offsets) - 1]])
                    own = buckets[np.repeat(chosen, np.diff(offsets))]
                    counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(at), pa.string()), "bucket": at.astype(np.int32),
                "n": found[at].astype(np.int64)})

    rows = (docs.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)))
    counts = np.zeros((len(languages), BUCKETS))
    counts[rows["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(int),
           rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
    # Every language weighs the same, however many texts it has.
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        one, zero = shares[code[:, bit] > 0].mean(axis=0), shares[code[:, bit] < 0].mean(axis=0)
        weights[:, bit] = np.log(one / zero)
    return LanguageModel(languages, code, weights)
