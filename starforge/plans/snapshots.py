"""What changed between two stored states of a table, found by its values alone.

A snapshot is stored with a digest of every range of ids. Two snapshots are compared by their
digests first. Only rows of ranges that differ are then compared one by one, so what stayed the
same is never shuffled. Deletions are found too, and changes that left no other trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.warehouse import Warehouse

IDS_PER_RANGE = 1_000


def _range(key: str) -> Column:
    return F.floor(F.col(key) / IDS_PER_RANGE).cast("long")


def store_snapshot(wh: Warehouse, name: str, rows: DataFrame, key: str) -> int:
    """Store ``rows``, in which the integer ``key`` is unique and never NULL; returns the snapshot's number.

    Rows are stored in the order of ids, so that a later comparison can skip files.
    """
    wh.write(f"{name}_snapshot", rows.repartitionByRange(key).sortWithinPartitions(key))
    number = wh.current_version(f"{name}_snapshot")
    stored = wh.read(f"{name}_snapshot", version=number)
    sums = [F.sum(F.xxhash64(F.lit(seed), *[F.struct(c) for c in stored.columns]).cast("decimal(38,0)")).alias(f"sum_{seed}")
            for seed in (1, 2)]
    digests = stored.groupBy(_range(key).alias("range")).agg(F.count("*").alias("n"), *sums)
    wh.write(f"{name}_digests_{number}", digests)
    return number


def changed_ranges(wh: Warehouse, name: str, before: int, after: int) -> DataFrame:
    """The ranges of ids in which two snapshots differ."""
    old, new = (wh.read(f"{name}_digests_{number}") for number in (before, after))
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select("range").distinct()


def snapshot_changes(wh: Warehouse, name: str, key: str, before: int, after: int) -> DataFrame:
    """One row per id on which two snapshots differ.

    ``change`` is insert, update or delete. ``changed_columns`` lists the columns an update changed;
    NULL equals only NULL. The others are the later snapshot's columns, or for a delete the earlier one's.
    """
    ranges = changed_ranges(wh, name, before, after)
    low, high = ranges.agg(F.min("range"), F.max("range")).first()
    sides = []
    for number in (before, after):
        rows = wh.read(f"{name}_snapshot", version=number)
        if low is None:
            rows = rows.limit(0)
        else:  # the plain bounds let Parquet skip what lies outside
            rows = rows.where(F.col(key).between(low * IDS_PER_RANGE, (high + 1) * IDS_PER_RANGE))
        sides.append(rows.withColumn("range", _range(key)).join(ranges, "range", "left_semi").drop("range")
                     .select(key, F.struct(*rows.columns).alias("row")))
    columns = sides[0].schema["row"].dataType.names
    old, new = (side.alias(alias) for side, alias in zip(sides, ("old", "new"), strict=True))
    differs = F.concat_ws(",", *[F.when(~F.col(f"old.row.{c}").eqNullSafe(F.col(f"new.row.{c}")), F.lit(c)) for c in columns])
    change = F.when(F.col("old.row").isNull(), "insert").when(F.col("new.row").isNull(), "delete").otherwise("update")
    return (old.join(new, key, "full_outer")
            .select(change.alias("change"), differs.alias("differs"), F.coalesce("new.row", "old.row").alias("row"))
            .where("change <> 'update' or differs <> ''")
            .select(F.col(f"row.{key}"), "change", F.when(F.col("change") == "update", F.col("differs")).alias("changed_columns"),
                    *[F.col(f"row.{c}") for c in columns if c != key]))
