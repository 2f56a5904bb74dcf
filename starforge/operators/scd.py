"""Dimension maintenance: Type 1 upserts, insert-only loads and surrogate keys.

Parquet tables have no MERGE and no unique index, so the upsert is expressed as a full
outer join between the current dimension and the staged batch, keyed on the natural id:

* id only in the batch   -> inserted with a new surrogate key
* id in both             -> listed columns overwritten by the batch (even with NULL),
                            surrogate key and other columns kept
* id only in the target  -> kept unchanged (nothing is deleted, no history is kept)

A batch that holds an id twice, or a NULL id, is an error. The check is part of the same
plan, so the write fails and the old table stays current.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from starforge.session import checkpoint_root

# New members per bucket when numbering surrogate keys; each bucket is sorted in one task.
ROWS_PER_KEY_BUCKET = 1_000_000
# Below this many new members per bucket, splitting further to use more cores is not worth it.
MIN_ROWS_PER_KEY_BUCKET = 50_000
# Upper bound on buckets, which bounds the offsets table that is broadcast.
MAX_KEY_BUCKETS = 4_096


def duplicate_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Natural keys that occur more than once in ``source``, with their counts."""
    return (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def single_row_per_key(source: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The batch plus a ``_present`` flag; raises inside the plan on a repeated or NULL key.

    Rows per key are counted over a window on the key, so the batch is computed once and the
    upsert's join reuses its shuffle.
    """
    key_text = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    missing = F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda is_null: is_null)
    present = (F.when(missing, F.raise_error(F.lit("NULL key in upsert batch")))
               .when(rows > 1, F.raise_error(F.concat(F.lit("duplicate key in upsert batch: "), key_text)))
               .otherwise(F.lit(True)))
    return source.select(*keys, *cols, present.alias("_present"))


def _with_bucket(rows: DataFrame, ident: Column, bounds: list[int]) -> DataFrame:
    """Adds ``_bucket``, which never decreases with the id: a binary search among the bounds.

    As doubles, ids beyond 2**53 may share a bucket with a neighbour; their order is kept.
    """
    splits = [-math.inf, *sorted({float(b) for b in bounds}), math.inf]
    if len(splits) < 3:
        return rows.withColumn("_bucket", F.lit(0.0))
    tagged = rows.withColumn("_place", ident.cast("double"))
    return Bucketizer(splits=splits, inputCol="_place", outputCol="_bucket").transform(tagged).drop("_place")


def assign_surrogate_keys(rows: DataFrame, id_col: str, key_col: str, start: int,
                          rows_per_bucket: int = ROWS_PER_KEY_BUCKET,
                          count: int | None = None) -> DataFrame:
    """Number ``rows`` start+1, start+2, ... in ascending order of their unique ``id_col``.

    A global ``row_number()`` would sort every row in one task. Instead rows are split
    into buckets by an order-preserving function of the id (its position among
    approximate quantile boundaries of the ids), each bucket is counted, a running sum
    over the small counts table gives each bucket's offset, and ``row_number()`` runs
    within buckets only. Because the bucket function never decreases with the id, the
    keys equal the global numbering whatever the bucket boundaries, so they are the same
    on every run and partitioning.
    ``count`` is the number of rows when the caller already knows it.
    """
    dtype = rows.schema[id_col].dataType
    if not isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        raise TypeError(f"surrogate keys need an integer id column, got {dtype}")
    n = rows.select(id_col).count() if count is None else count
    if n == 0:
        return rows.withColumn(key_col, F.lit(None).cast("long"))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    # A few buckets per core, so hashing buckets onto tasks still keeps every core busy.
    spread = min(4 * cores, math.ceil(n / min(MIN_ROWS_PER_KEY_BUCKET, rows_per_bucket)))
    buckets = min(MAX_KEY_BUCKETS, max(1, math.ceil(n / rows_per_bucket), spread))
    ident = F.col(id_col).cast("long")
    if buckets == 1:
        # Few new members: one sorted task numbers them all.
        return rows.withColumn(key_col, (F.lit(start) + F.row_number().over(
            Window.orderBy(ident))).cast("long"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = rows.agg(F.percentile_approx(ident, fractions, 10_000).alias("b")).first()["b"]
    bounds = sorted(set(int(b) for b in bounds))
    tagged = _with_bucket(rows, ident, bounds)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(ident)
    return (tagged.join(F.broadcast(offsets), "_bucket")
            .withColumn(key_col, (F.lit(start) + F.col("_offset")
                                  + F.row_number().over(within)).cast("long"))
            .drop("_bucket", "_offset"))


def scd1_upsert(target: DataFrame, source: DataFrame, keys: list[str], surrogate_key: str,
                update_cols: list[str], stats: dict | None = None,
                small_batch: bool = False, key_floor: int = 0) -> DataFrame:
    """Type 1 upsert of ``source`` into ``target``; returns the next state of the target.

    ``target`` holds ``surrogate_key``, ``keys``, ``update_cols`` and possibly more columns,
    which are kept. New members are numbered after the highest existing surrogate key
    (and after ``key_floor``). The target and the batch are joined once; one pass over the
    joined rows finds that key, the number of new members and the size of the result.
    ``stats``, when given, receives ``rows`` and ``inserted``. Needs the session's
    checkpoint folder to be set.

    With ``small_batch`` (a micro-batch much smaller than the target), only the members
    the batch touches are joined: the batch's ids split the target with a semi and an
    anti join, which Spark can broadcast, so the bulk of the target is not shuffled.
    """
    if len(keys) != 1:
        raise ValueError("scd1_upsert expects one natural key column")
    if small_batch:
        return _upsert_touched(target, source, keys, surrogate_key, update_cols, stats)
    key = keys[0]
    other = [c for c in target.columns if c not in keys and c != surrogate_key
             and c not in update_cols]
    src = single_row_per_key(source.select(*keys, *update_cols), keys, update_cols)
    t = target.alias("t")
    s = src.alias("s")
    merged = t.join(s, on=keys, how="full_outer").select(
        F.col(key),
        F.col(f"t.{surrogate_key}").alias(surrogate_key),
        *[F.when(F.col("s._present"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
          for c in update_cols],
        *[F.col(f"t.{c}").alias(c) for c in other],
    )
    # Joined once and written to the session's reliable checkpoint folder: the summary,
    # the kept members and the new members below all read it instead of joining again,
    # and the repeated-key check fails here, before anything is written.
    checkpoint_root(target.sparkSession)
    merged = merged.checkpoint(eager=True)
    summary = merged.agg(F.max(surrogate_key).alias("top"),
                         F.count_if(F.col(surrogate_key).isNull()).alias("new"),
                         F.count(F.lit(1)).alias("rows")).first()
    start = max(summary["top"] or 0, key_floor)
    if stats is not None:
        stats.update(rows=summary["rows"], inserted=summary["new"])
    known = merged.where(F.col(surrogate_key).isNotNull())
    new = assign_surrogate_keys(merged.where(F.col(surrogate_key).isNull()).drop(surrogate_key),
                                key, surrogate_key, start, count=summary["new"])
    return known.unionByName(new).select(*target.columns)


def _upsert_touched(target: DataFrame, source: DataFrame, keys: list[str], surrogate_key: str,
                    update_cols: list[str], stats: dict | None) -> DataFrame:
    ids = source.select(*keys).distinct()
    floor = target.agg(F.max(surrogate_key)).first()[0] or 0
    untouched = target.join(ids, keys, "left_anti")
    touched = target.join(ids, keys, "left_semi")
    inner: dict = {}
    upserted = scd1_upsert(touched, source, keys, surrogate_key, update_cols, inner,
                           key_floor=floor)
    if stats is not None:
        stats.update(rows=None, inserted=inner.get("inserted"))
    return untouched.unionByName(upserted)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Add the source rows whose keys the target lacks; never change a target row."""
    fresh = source.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def classify_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                    compare_cols: list[str]) -> DataFrame:
    """Tag each id of an upsert as inserted, changed, unchanged or retained.

    NULL equals NULL and text is compared exactly. Returns ``keys`` plus ``change``.
    """
    t = target.select(*keys, *compare_cols, F.lit(True).alias("_t")).alias("t")
    s = source.select(*keys, *compare_cols, F.lit(True).alias("_s")).alias("s")
    same = F.lit(True)
    for c in compare_cols:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    change = (F.when(F.col("t._t").isNull(), "inserted")
              .when(F.col("s._s").isNull(), "retained")
              .when(same, "unchanged")
              .otherwise("changed"))
    return t.join(s, on=keys, how="full_outer").select(*keys, change.alias("change"))
