"""Centroid clustering of vectors over blocks in the order of a space-filling curve.

Vectors are sorted along a Hilbert curve and cut into blocks, so the vectors of a block lie close
together. Each block has the box around them, its zone map. A centroid that is farther than another
from every point of the box can't be nearest to any vector of the block. The vectors are compared
with the remaining centroids only. All arithmetic is on integers, so results are exact and don't
depend on how the data is spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage

SIZE = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256
LARGEST = 1 << 20    # components beyond this, after scaling, count as this
BLOCK = 256
CURVE_AXES = 8       # the axes on which the vectors vary most; 8 bits of each make up the key
CURVE_BITS = 8


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with unsigned coordinates below 2**bits.

    There may be 64 // bits coordinates. From the highest bit down, each coordinate's bit either
    mirrors the first coordinate below that bit or swaps its lower bits with the coordinate's.
    A Gray code then orders the cells.
    """
    x = points.astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        high, lower = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in range(len(x)):
            mirrored = (x[axis] & high) > 0
            swapped = np.where(mirrored, np.uint64(0), (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(mirrored, lower, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << bit), np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return keys


def _vectors(column: pa.Array, size: int = SIZE) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, size)


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.asarray(batch.column("embedding").flatten(), np.float64).reshape(-1, SIZE)
        values = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "vec_id": batch.column("vec_id"), "vector": pa.array([row.tobytes() for row in values], pa.binary())})


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sum and sum of squares of each component within a task."""
    n, sums = 0, np.zeros((2, SIZE))
    for batch in batches:
        values = _vectors(batch.column("vector")).astype(float)
        n, sums = n + len(values), sums + [values.sum(axis=0), (values ** 2).sum(axis=0)]
    yield pa.RecordBatch.from_pydict({"axis": np.arange(SIZE, dtype=np.int32), "n": np.full(SIZE, n), "total": sums[0], "squares": sums[1]})


def _placed(axes: np.ndarray, low: np.ndarray, width: np.ndarray) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = 1 << CURVE_BITS
        for batch in batches:
            values = _vectors(batch.column("vector"))[:, axes]
            keys = hilbert_keys(np.clip((values - low) / width * cells, 0, cells - 1).astype(np.int64))
            yield batch.append_column("place", pa.array((keys ^ np.uint64(1 << 63)).view(np.int64)))

    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = _vectors(part.column("vector"))
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                **{name: pa.array([x.tobytes()], pa.binary()) for name, x in (
                    ("vectors", vectors), ("low", vectors.min(axis=0)), ("high", vectors.max(axis=0)))}})


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to a vector between ``low`` and ``high``, in ascending order.

    Each is compared with the one nearest to the middle of the box. The difference of a vector's
    squared distances to two centroids is linear in the vector, so a corner of the box has its bound.
    """
    pivot = centroids[((centroids - (low + high) // 2) ** 2).sum(axis=1).argmin()]
    slope = 2 * (centroids - pivot)
    most = (pivot ** 2).sum() - (centroids ** 2).sum(axis=1) + np.maximum(slope * low, slope * high).sum(axis=1)
    return np.flatnonzero(most >= 0)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block its ids, vectors, nearest centroids and squared distances to them."""
    for ids, *values in zip(*(batch.column(name).to_pylist() for name in ("ids", "vectors", "low", "high")), strict=True):
        vectors, low, high = (np.frombuffer(x, np.int32).astype(np.int64) for x in values)
        vectors = vectors.reshape(-1, SIZE)
        near = candidates(low, high, centroids)
        # Exact: all terms stay far below 2**53.
        distances = ((vectors ** 2).sum(axis=1)[:, None] + (centroids[near] ** 2).sum(axis=1)
                     - 2 * vectors.astype(float) @ centroids[near].astype(float).T).astype(np.int64)
        best = distances.argmin(axis=1)  # the first of equal ones
        yield ids, vectors, near[best], distances[np.arange(len(best)), best]


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each centroid with vectors: their number, joint distance and componentwise sum."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Number and distance come first, then the sums.
        sums = np.zeros((len(centroids), 2 + SIZE), np.int64)
        for batch in batches:
            for _, vectors, cluster, distance in _nearest(batch, centroids):
                np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance, vectors]))
        yield pa.RecordBatch.from_pydict({
            "cluster": np.arange(len(sums), dtype=np.int32), "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    rows = (blocks.mapInArrow(total, "cluster int, sums array<long>").groupBy("cluster")
            .agg(*[F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(2 + SIZE)]).collect())
    return {row[0]: (int(row[1]), int(row[2]), [int(x) for x in row[3:]]) for row in rows if row[1]}


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """The nearest centroid of every vector after ``rounds`` of k-means.

    ``vectors`` has vec_id and embedding. Vectors that are null, don't have 64 components, or have a
    null or non-finite one are left out. Components count as whole 256ths, rounded down, and up to
    4,096 in size. The ``count`` vectors with the least SHA-256 of "seed:vec_id" are the first
    centroids, so fewer vectors make fewer centroids; a vector without an id is none. Of equal
    distances the first centroid counts. A centroid without vectors stays where it is.

    Returns vec_id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256``.
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = cut_lineage(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                       .where(F.size("embedding") == SIZE).where(~unfit)
                       .mapInArrow(_scaled, "vec_id long, vector binary"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(draw, "vector").limit(count).select("vector").collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return kept.sparkSession.createDataFrame(
            [], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.stack([np.frombuffer(row[0], np.int32) for row in first]).astype(np.int64)

    spread = (kept.mapInArrow(_spread, "axis int, n long, total double, squares double")
              .groupBy("axis").agg(*[F.sum(x).alias(x) for x in ("n", "total", "squares")]).orderBy("axis").toPandas())
    mean = (spread["total"] / spread["n"]).to_numpy()
    deviation = np.sqrt(np.maximum((spread["squares"] / spread["n"]).to_numpy() - mean ** 2, 1))
    axes = np.argsort(-deviation, kind="stable")[:CURVE_AXES]
    low, width = (mean - 2.5 * deviation)[axes], 5 * deviation[axes]
    # Ids split equal vectors, so many copies of one don't meet in a task.
    blocks = cut_lineage(
        kept.mapInArrow(_placed(axes, low, width), "vec_id long, vector binary, place long")
        .repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
        .mapInArrow(_blocks, "ids array<long>, vectors binary, low binary, high binary"))

    for _ in range(rounds):
        for k, (n, _, sums) in _totals(blocks, centroids).items():
            centroids[k] = [x // n for x in sums]
    inertia = {k: distance for k, (_, distance, _) in _totals(blocks, centroids).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _nearest(batch, centroids):
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.array(ids, pa.int64()), "cluster": cluster.astype(np.int32), "distance": distance})

    def of_cluster(values: list) -> F.Column:
        return F.array(*map(F.lit, values))[F.col("cluster")]

    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    return blocks.mapInArrow(assign, schema).select(
        "*", of_cluster([inertia.get(k, 0) for k in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
