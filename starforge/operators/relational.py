"""Relational building blocks: projections, filters, joins, distinct and sort.

Most are thin on purpose: Catalyst already pushes filters and column pruning into the
scan. What is not thin is the dimension lookup, which decides between a broadcast and a
shuffle join from the dimension's measured size, and in the shuffle case salts the few
very frequent ids (such as a reseller holding a large share of all orders) over many
tasks, so that no single task receives them all.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType

# Broadcast a dimension only when its looked-up columns are estimated below this size.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# In a shuffle join, ids holding at least this share of the fact rows are salted.
HOT_KEY_MIN_SHARE = 0.01
# Tasks one hot id is spread over in a salted shuffle join.
SALT_BUCKETS = 32


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def left_join_hierarchy(base: DataFrame, levels: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chain left joins up a hierarchy; every base row is kept.

    Each level is ``(table, child_col, parent_col)``: ``child_col`` is a column already in
    the result, ``parent_col`` the level's key. Level columns should be uniquely named.
    """
    out = base
    for table, child_col, parent_col in levels:
        out = out.join(table, out[child_col] == table[parent_col], "left")
    return out


def inner_join_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join on differently named keys; left rows with no match are dropped."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def header_detail_join(header: DataFrame, detail: DataFrame, key: str) -> DataFrame:
    """One-to-many join of headers and lines; lines or headers without a partner drop out."""
    return header.join(detail, key, "inner")


def _type_width(dtype) -> int:
    if isinstance(dtype, StringType):
        return 32
    if isinstance(dtype, DecimalType):
        return 16
    return 8


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough size of ``rows`` rows of ``df`` from its column types."""
    return rows * (8 + sum(_type_width(f.dataType) for f in df.schema.fields))


def hot_ids_by_column(facts: DataFrame, cols: Sequence[str],
                      min_share: float = HOT_KEY_MIN_SHARE) -> dict[str, list]:
    """For each id column, the ids on at least ``min_share`` of the rows.

    One Spark job: per column an aggregation with map-side combining keeps only its
    ``ceil(1/min_share)`` most frequent ids, and a plain row count gives the total, so at
    most that many ids per column reach the driver.
    """
    most = math.ceil(1 / min_share)
    parts = [facts.agg(F.lit(None).cast("string").alias("_col"),
                       F.lit(None).cast("string").alias("_id"),
                       F.count(F.lit(1)).alias("_n"))]
    for c in cols:
        counted = facts.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counted.orderBy(F.col("_n").desc()).limit(most).select(
            F.lit(c).alias("_col"), F.col(c).cast("string").alias("_id"), "_n"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    rows = union.collect()
    total = next((r["_n"] for r in rows if r["_col"] is None), 0)
    out: dict[str, list] = {c: [] for c in cols}
    for r in rows:
        if r["_col"] is not None and r["_n"] >= min_share * total:
            out[r["_col"]].append(_typed(r["_id"], facts.schema[r["_col"]].dataType))
    return out


def _typed(text: str, dtype):
    """A collected id back in its column's Python type."""
    if isinstance(dtype, IntegralType):
        return int(text)
    if isinstance(dtype, DateType):
        return dt.date.fromisoformat(text)
    return text


def hot_ids(facts: DataFrame, col: str, min_share: float = HOT_KEY_MIN_SHARE) -> list:
    """Ids of ``col`` that occur on at least ``min_share`` of the rows."""
    return hot_ids_by_column(facts, [col], min_share)[col]


def fits_broadcast(dim: DataFrame, dim_col: str, key_col: str | Sequence[str],
                   dim_rows: int, broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the (id, key) pairs of ``dim`` are small enough to broadcast."""
    values = [key_col] if isinstance(key_col, str) else list(key_col)
    return estimated_bytes(dim.select(dim_col, *values), dim_rows) <= broadcast_max_bytes


def salted_join(tagged: DataFrame, pairs: DataFrame, hot: list, buckets: int,
                 how: str = "inner") -> DataFrame:
    """Shuffle join on the id in which each hot id is spread over ``buckets`` salts.

    A fact row with a hot id gets a salt from a hash of its own columns (the same on every
    recomputation); the dimension row of a hot id is repeated once per salt. Rows of one
    hot id thus land in ``buckets`` tasks instead of one, in a single join.
    """
    is_hot = F.col("_lk_fact_id").isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in tagged.columns]),
                                 F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    facts = tagged.withColumn("_lk_salt", salt)
    spread = F.when(F.col("_lk_id").isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))) \
        .otherwise(F.array(F.lit(0)))
    dims = pairs.withColumn("_lk_dsalt", F.explode(spread))
    cond = (F.col("_lk_fact_id") == F.col("_lk_id")) & (F.col("_lk_salt") == F.col("_lk_dsalt"))
    return facts.join(dims, cond, how).drop("_lk_salt", "_lk_dsalt")


def lookup_key(facts: DataFrame, dim: DataFrame, fact_col: str | Column, dim_col: str,
               key_col: str | Sequence[str], dim_rows: int | None = None,
               broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
               min_share: float = HOT_KEY_MIN_SHARE, hot: list | None = None,
               salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``key_col`` (one or more columns) from ``dim`` to each fact row whose id
    matches; others are dropped.

    ``dim`` must hold each id once. The join is a broadcast hash join when the (id, key)
    pairs of the dimension are estimated below ``broadcast_max_bytes``. Otherwise it is a
    shuffle join in which the ids covering at least ``min_share`` of the facts (``hot``,
    found here when not given) are salted over ``salt_buckets`` tasks.
    """
    fact_id = F.col(fact_col) if isinstance(fact_col, str) else fact_col
    values = [key_col] if isinstance(key_col, str) else list(key_col)
    pairs = dim.select(F.col(dim_col).alias("_lk_id"), *[F.col(c) for c in values])
    if dim_rows is None:
        dim_rows = pairs.count()
    tagged = facts.withColumn("_lk_fact_id", fact_id)
    cond = F.col("_lk_fact_id") == F.col("_lk_id")
    if fits_broadcast(dim, dim_col, values, dim_rows, broadcast_max_bytes):
        joined = tagged.join(F.broadcast(pairs), cond, "inner")
    else:
        if hot is None:
            # A stream cannot be counted ahead of time; there skew is left to adaptive
            # execution of each micro-batch.
            hot = [] if facts.isStreaming else hot_ids(tagged, "_lk_fact_id", min_share)
        joined = (salted_join(tagged, pairs, hot, salt_buckets) if hot
                  else tagged.join(pairs, cond, "inner"))
    return joined.drop("_lk_fact_id", "_lk_id")


def as_of_lookup(facts: DataFrame, versions: DataFrame, id_col: str, at: str, from_col: str,
                 values: Sequence[str], broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Add ``values`` of the version of ``id_col`` that held at the moment ``at`` of each fact row.

    A version holds from ``from_col`` on, that moment included, until the next one starts; one
    without a start holds from the beginning. Of versions with the same start the one with the
    greatest values counts. Rows for which no version held are dropped.

    The versions of an id are gathered in one row, so that the join compares ids only and each fact
    row stays one row, however many versions there are.
    """
    held = F.struct(from_col, *values)
    packed = versions.groupBy(id_col).agg(F.sort_array(F.collect_list(held)).alias("_versions"))
    fits = estimated_bytes(versions.select(id_col, from_col, *values), versions.count()) <= broadcast_max_bytes
    joined = lookup_key(facts, packed, id_col, id_col, "_versions", dim_rows=0 if fits else None,
                        broadcast_max_bytes=broadcast_max_bytes if fits else -1)
    begun = F.filter("_versions", lambda version: version[from_col].isNull() | (version[from_col] <= F.col(at)))
    joined = joined.withColumn("_version", F.try_element_at(begun, F.lit(-1))).where("_version is not null")
    return joined.select(*facts.columns, *[F.col(f"_version.{name}").alias(name) for name in values])


def date_cast_join(facts: DataFrame, dimdate: DataFrame, ts_col: str, dim_rows: int | None = None,
                   broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a timestamp to the date dimension by its calendar date (time of day dropped)."""
    return lookup_key(facts, dimdate, F.col(ts_col).cast("date"), "full_date", "datekey",
                      dim_rows=dim_rows, broadcast_max_bytes=broadcast_max_bytes)


def star_key_lookup(facts: DataFrame,
                    lookups: Sequence[tuple[DataFrame, str, str, str, int | None]],
                    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
                    min_share: float = HOT_KEY_MIN_SHARE) -> DataFrame:
    """Swap natural ids for surrogate keys; a row that misses any dimension is dropped.

    Each lookup is ``(dim, fact_col, dim_col, key_col, dim_rows)``. The hot ids of every
    lookup that must shuffle are found together, in one job over the incoming facts.
    """
    sized = [(dim, fact_col, dim_col, key_col,
              dim.count() if dim_rows is None else dim_rows)
             for dim, fact_col, dim_col, key_col, dim_rows in lookups]
    shuffled = [fact_col for dim, fact_col, dim_col, key_col, rows in sized
                if not fits_broadcast(dim, dim_col, key_col, rows, broadcast_max_bytes)]
    hot = ({} if not shuffled or facts.isStreaming
           else hot_ids_by_column(facts, shuffled, min_share))
    out = facts
    for dim, fact_col, dim_col, key_col, rows in sized:
        out = lookup_key(out, dim, fact_col, dim_col, key_col, dim_rows=rows,
                         broadcast_max_bytes=broadcast_max_bytes, min_share=min_share,
                         hot=hot.get(fact_col, [] if facts.isStreaming else None))
    return out
