"""Toxicity scores from class-conditional Kneser-Ney models.

One model is made of toxic texts, the other of ordinary ones. Both give the chance of an expression,
the start of a word, within a kind of text. The kinds are groups of texts with similar letters, in
effect languages, so that a language with few toxic texts isn't taken for a harmless one.

A model takes a discount from the count of each expression and gives the sum of the discounts to
the backoff, which both models share: the number of texts, labelled or not, that an expression
occurs in. Both give the same share to it. So an expression too rare for a count of its own says
nothing about the class, and only the others need to be sent to the tasks.

A text's log-likelihood ratio per expression is compared with those of labelled texts that the
models haven't seen, which gives its chance of being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text_arrays import mix, small_batches, text_slices
from starforge.session import cut_lineage

STEM_BYTES = 8
KINDS = 8
KINDS_SAMPLE = 4_000        # texts that the kinds are found from
LEAST_APART = 0.15          # squared distance of two kinds; languages are 0.3 or more apart
LEAST_SHARE = 0.01          # of the sampled texts in a kind
LABELLED = 1 << 19          # labelled documents learned from, about; more are sampled down to this
DISCOUNT = 5
DAMPING = 0.7               # an expression that occurs n times in a text counts as n ** DAMPING
UNIT = 64                   # counts are summed in whole parts of this
TUNED = 5                   # one labelled text in so many is kept for comparing the ratios
BINS = 1000

_LETTER = np.zeros(256, np.uint8)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)
# Letters as 64 features: one for each of a to z, the others for the bytes of all further letters.
_FEATURE = np.where(_LETTER >= 128, 26 + _LETTER % 38, np.maximum(_LETTER, 97).astype(np.int64) - 97)


def expressions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct expressions of each text: its row, the expression's bytes as one number, its weight."""
    letters = _LETTER[data]
    start = letters > 0
    start[1:] &= letters[:-1] == 0
    firsts = offsets[:-1][np.diff(offsets) > 0]
    start[firsts] = letters[firsts] > 0
    at = np.flatnonzero(start)
    rows = np.searchsorted(offsets, at, side="right") - 1
    ends = offsets[rows + 1]
    padded = np.append(letters, np.zeros(STEM_BYTES, np.uint8))
    stems, inside = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    for k in range(STEM_BYTES):
        letter = padded[at + k]
        inside &= (letter > 0) & (at + k < ends)
        stems = stems << np.uint64(8) | np.where(inside, letter, 0).astype(np.uint64)
    order = np.lexsort((stems, rows))
    rows, stems = rows[order], stems[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (stems[1:] != stems[:-1])
    kept = np.flatnonzero(new)
    return rows[kept], stems[kept], np.diff(kept, append=len(rows)) ** DAMPING


def profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The roots of the shares of each letter feature per text; zeros for a text without letters."""
    letter = _LETTER[data] > 0
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[letter]
    counts = np.bincount(rows * 64 + _FEATURE[data[letter]], minlength=64 * (len(offsets) - 1)).reshape(-1, 64)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def nearest_kind(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    return ((kinds ** 2).sum(axis=1) - 2 * points @ kinds.T).argmin(axis=1)


def _find_kinds(points: np.ndarray) -> np.ndarray:
    """K-means of profiles; each first centre is drawn by its distance from those before it.

    A kind that is small, or close to a larger one, is given up: too narrow a kind could consist of
    toxic texts only, and then there is nothing to compare them with.
    """
    rng, kinds = np.random.default_rng(13), points[:1]
    while 0 < len(kinds) < KINDS:
        far = ((points[:, None] - kinds) ** 2).sum(axis=2).min(axis=1)
        if far.sum() < 1e-9:
            break
        kinds = np.vstack([kinds, points[rng.choice(len(points), p=far / far.sum())]])
    for _ in range(20):
        own = nearest_kind(points, kinds) if len(kinds) else np.zeros(0, int)
        kinds = np.array([points[own == k].mean(axis=0) if (own == k).any() else kind for k, kind in enumerate(kinds)])
    kept: list[np.ndarray] = []
    sizes = np.bincount(nearest_kind(points, kinds), minlength=len(kinds)) if len(kinds) else np.zeros(0, int)
    for k in np.argsort(-sizes, kind="stable"):
        apart = all(((kinds[k] - other) ** 2).sum() > LEAST_APART for other in kept)
        if not kept or apart and sizes[k] >= LEAST_SHARE * len(points):
            kept.append(kinds[k])
    return np.array(kept).reshape(-1, 64)


@dataclass
class ToxicityModel:
    kinds: np.ndarray    # letter profiles
    keys: np.ndarray     # sorted hashes of kind and expression
    ratios: np.ndarray   # log-likelihood ratio of each key; that of all others is 0
    share: float         # of toxic texts; the score of texts without words, and of all if nothing was learned
    slope: float = 0.0
    bias: float = 0.0

    def ratio(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The mean log-likelihood ratio of each text's expressions; NaN without any."""
        rows, stems, weights = expressions(data, offsets)
        n = len(offsets) - 1
        total = np.bincount(rows, weights, minlength=n)
        found = np.zeros(len(rows))
        if len(self.keys):
            keys = _keys(nearest_kind(profiles(data, offsets), self.kinds)[rows], stems)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = np.where(self.keys[at] == keys, self.ratios[at], 0)
        return np.where(total > 0, np.bincount(rows, weights * found, minlength=n) / np.maximum(total, 1), np.nan)

    def chance(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic, from 0 to 1."""
        ratio = self.ratio(data, offsets)
        odds = np.clip(self.slope * np.clip(ratio, -0.5, 0.5) + self.bias, -30, 30)
        return np.where(np.isnan(ratio) | (self.slope == 0), self.share, 1 / (1 + np.exp(-odds)))

    def score(self, text: Column) -> Column:
        """The chance that a text is toxic. Null counts as empty."""
        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            parts = (self.chance(data, offsets) for _, _, data, offsets in text_slices(texts))
            return pa.array(np.concatenate([np.zeros(0), *parts]))

        return scored(text)


def _keys(kinds: np.ndarray, stems: np.ndarray) -> np.ndarray:
    return mix(stems ^ mix(kinds.astype(np.uint64) + np.uint64(1)))


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by their doc_id; all, if there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * most)


def _discounts(bins: np.ndarray, discount: float) -> tuple[float, float, float]:
    """The discounts of ordinary and toxic counts that free the same share of both, and that share.

    ``bins`` has rows of class, number of expressions and mean count.
    """
    ordinary, toxic = bins[bins[:, 0] == 0], bins[bins[:, 0] == 1]

    def freed(part: np.ndarray, at: float) -> float:
        return (part[:, 1] * np.minimum(part[:, 2], at)).sum() / (part[:, 1] * part[:, 2]).sum()

    if not len(ordinary) or not len(toxic):
        return np.inf, np.inf, 1.0
    share = freed(toxic, discount)
    low, high = 0.0, ordinary[:, 2].max()
    for _ in range(60):
        low, high = ((low + high) / 2, high) if freed(ordinary, (low + high) / 2) < share else (low, (low + high) / 2)
    return high, discount, share


def _fit(ratio: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and bias of the chance of being toxic, by logistic regression."""
    mean = np.average(ratio, weights=times)
    spread = np.sqrt(np.average((ratio - mean) ** 2, weights=times)) + 1e-6
    x, w = np.stack([(ratio - mean) / spread, np.ones(len(ratio))]), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        curve = (x * times * chance * (1 - chance)) @ x.T + np.diag([0.1, 0.01])
        w = w + np.linalg.solve(curve, x @ (times * (toxic - chance)) - np.array([0.1, 0.01]) * w)
    slope = max(w[0], 0.0) / spread
    return slope, w[1] - slope * mean


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) and the ``labels`` (doc_id, toxic: 1 or 0).

    Null texts, labels and ids are left out; a document labelled both ways counts as toxic. Without
    toxic and ordinary texts all scores are equal.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("text is not null")
    sample = _sampled(docs, KINDS_SAMPLE).select("text").toPandas()["text"].tolist()
    points = [np.zeros((0, 64)), *(profiles(data, offsets) for _, _, data, offsets in text_slices(pa.array(sample, pa.string())))]
    points = np.concatenate(points)
    kinds = _find_kinds(points[points.any(axis=1)])
    if not len(kinds):
        return ToxicityModel(kinds, np.zeros(0, np.uint64), np.zeros(0), 0.0)

    labels = cut_lineage(
        _sampled(labels.where("doc_id is not null and toxic is not null"), LABELLED).groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .withColumn("tuned", F.pmod(F.xxhash64("doc_id", F.lit(31)), F.lit(TUNED)) == 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").fill_null(-1).to_numpy()
            for first, end, data, offsets in text_slices(batch.column("text")):
                rows, stems, weights = expressions(data, offsets)
                kind, label = nearest_kind(profiles(data, offsets), kinds)[rows], toxic[first:end][rows]
                order = np.lexsort((stems, kind))
                kind, stems, label, weights = kind[order], stems[order], label[order], np.rint(UNIT * weights[order]).astype(np.int64)
                new = np.ones(len(kind), bool)
                new[1:] = (kind[1:] != kind[:-1]) | (stems[1:] != stems[:-1])
                at = np.flatnonzero(new)
                if len(at):
                    yield pa.RecordBatch.from_pydict({
                        "kind": kind[at].astype(np.int32), "stem": stems[at].view(np.int64), "texts": np.diff(at, append=len(new)),
                        **{name: np.add.reduceat(weights * (label == k), at) for k, name in enumerate(("ordinary", "toxic"))}})

    counts = cut_lineage(
        docs.join(F.broadcast(labels), "doc_id", "left")
        .select("text", F.when(~F.col("tuned"), F.col("toxic")).alias("toxic"))
        .mapInArrow(count, "kind int, stem long, texts long, ordinary long, toxic long")
        .groupBy("kind", "stem").agg(*[F.sum(x).alias(x) for x in ("texts", "ordinary", "toxic")]))
    model = ToxicityModel(kinds, *_ratios(counts, len(kinds)), 0.0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratio = np.concatenate([np.zeros(0), *(model.ratio(data, offsets) for _, _, data, offsets in text_slices(batch.column("text")))])
            place = np.floor((np.clip(np.nan_to_num(ratio), -0.5, 0.5) + 0.5) * BINS)
            yield pa.RecordBatch.from_pydict({"place": place.astype(np.int32), "toxic": batch.column("toxic")})

    seen = (docs.join(F.broadcast(labels.where("tuned").drop("tuned")), "doc_id").select("text", "toxic")
            .mapInArrow(compare, "place int, toxic int").groupBy("place", "toxic").agg(F.count("*").alias("n")).toPandas())
    if len(seen):
        toxic, times = (seen[name].to_numpy(float) for name in ("toxic", "n"))
        model.share = float(np.average(toxic, weights=times))
        model.slope, model.bias = _fit(seen["place"].to_numpy() / BINS - 0.5, toxic, times)
    return model


def _ratios(counts: DataFrame, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and log-likelihood ratios of the expressions with counts of their own."""
    classes = ("ordinary", "toxic")
    sized = counts.select("kind", F.posexplode(F.array(*classes)).alias("class", "n")).where("n > 0")
    bins = (sized.groupBy("kind", "class", F.floor(16 * F.log2("n")).alias("bin"))  # a few hundred for each kind
            .agg(F.count("*").alias("expressions"), F.avg("n").alias("mean")).toPandas())
    per_kind = [bins[bins["kind"] == k][["class", "expressions", "mean"]].to_numpy(float) for k in range(kinds)]
    found = [_discounts(x, float(DISCOUNT * UNIT)) for x in per_kind]
    limits = [F.array(*[F.lit(float(f[k])) for f in found])[F.col("kind")] for k in range(2)]
    # Only labelled texts give counts, so their number bounds these rows, however many texts there are.
    rows = counts.where((F.col("ordinary") > limits[0]) | (F.col("toxic") > limits[1])).toArrow()
    texts = counts.groupBy("kind").agg(F.sum("texts")).toPandas().set_index("kind").iloc[:, 0]
    kind = rows["kind"].to_numpy()
    limit, totals = np.array(found), np.array([[(x[x[:, 0] == k, 1] * x[x[:, 0] == k, 2]).sum() for k in range(2)] for x in per_kind])
    backoff = limit[kind, 2] * rows["texts"].to_numpy() / texts.reindex(kind).to_numpy(float)
    chance = [np.maximum(rows[name].to_numpy() - limit[kind, k], 0) / totals[kind, k] + backoff for k, name in enumerate(classes)]
    keys = _keys(kind, rows["stem"].to_numpy().view(np.uint64))
    order = np.argsort(keys)
    return keys[order], np.log(chance[1] / chance[0])[order]
