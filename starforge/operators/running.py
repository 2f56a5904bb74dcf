"""Running totals over all rows of a table, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import cut_lineage


def running_totals(df: DataFrame, order: Sequence[str], totals: Mapping[str, str], number: str) -> DataFrame:
    """Add the position of each row in ``order``, from 1, and running sums of columns.

    ``totals`` maps each new column to the one it sums, itself included. Rows that are equal in
    ``order`` follow each other in any order.

    The rows are dealt out in sorted ranges. The totals of the ranges, one small row each, give every
    range its start, and the rest happens within the ranges. A day or customer with very many rows
    is spread over several ranges, as long as the later columns of ``order`` differ.
    """
    ranges = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_range").agg(F.count("*").alias(number), *[F.sum(c).alias(name) for name, c in totals.items()])
    starts = sums.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in (number, *totals)])
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranges.withColumns({number: F.row_number().over(within), **{name: F.sum(c).over(so_far) for name, c in totals.items()}})
            .join(F.broadcast(starts), "_range")  # one row for each range
            .select(*df.columns, *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in (number, *totals)]))
