"""Incremental sales extract and fact merge, driven by a high-water mark on ``modifieddate``.

Only order lines whose line or header changed after the mark are staged. Rows that
arrive late count by their ``modifieddate``, not their order date. The ids of changed
orders are found first (filters pushed into both scans), and both tables are reduced
to those orders with semi joins before the header-line join, so an incremental run
shuffles the changed orders only, not the whole history.

The merge replaces all fact rows of each changed order, so its unchanged lines stay in and
whatever the change took away goes. It rewrites only the parts of the fact that hold such orders.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.plans.extract import extract_sales
from starforge.plans.facts import load_fact_sales
from starforge.plans.loads import DIMENSIONS_ONLY, run_star_load
from starforge.schemas import STAGING, WAREHOUSE, conform
from starforge.session import cut_lineage
from starforge.sources.parts import ROWS_PER_PART, PartedTable
from starforge.sources.warehouse import Warehouse

DEFAULT_SINCE = dt.datetime(2024, 7, 1)
MARK_TABLE = "sales_high_water_mark"


def _literal(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def changed_orders(header: DataFrame, detail: DataFrame, since: dt.datetime) -> DataFrame:
    """The ids of orders with a header or a line that changed after ``since``."""
    changed = [t.where(F.col("modifieddate") > _literal(since)).select("salesorderid") for t in (header, detail)]
    return changed[0].unionByName(changed[1]).distinct()


def changed_sales(header: DataFrame, detail: DataFrame, since: dt.datetime,
                  until: dt.datetime | None = None) -> DataFrame:
    """Staged (header, line) pairs in which the line or the header changed after ``since``.

    Rows changed after ``until``, if given, are left for a later run.
    """
    if until is not None:
        header, detail = (t.where(F.col("modifieddate") <= _literal(until)) for t in (header, detail))
    mark = _literal(since)
    orders = changed_orders(header, detail, since)
    h = header.join(orders, "salesorderid", "left_semi")
    d = detail.join(orders, "salesorderid", "left_semi")
    pairs = (h.select("salesorderid", "orderdate", "customerid", "territoryid",
                      F.col("modifieddate").alias("_h_mod"))
             .join(d.select("salesorderid", "salesorderdetailid", "productid", "orderqty",
                            "unitprice", "linetotal", F.col("modifieddate").alias("_d_mod")),
                   "salesorderid"))
    pairs = pairs.where((F.col("_h_mod") > mark) | (F.col("_d_mod") > mark))
    return conform(pairs, STAGING["sales_raw"])


def high_water_mark(header: DataFrame, detail: DataFrame) -> DataFrame:
    """The greatest ``modifieddate`` read from either table, as a one-row table."""
    marks = (header.select("modifieddate").unionByName(detail.select("modifieddate")))
    return marks.agg(F.max("modifieddate").alias("high_water_mark"))


def stored_mark(wh: Warehouse) -> dt.datetime | None:
    return wh.read(MARK_TABLE).first()["high_water_mark"] if wh.exists(MARK_TABLE) else None


def store_mark(wh: Warehouse, *marks: dt.datetime | None) -> None:
    """Keep the latest of ``marks`` and the stored one, so the mark never moves back."""
    known = [mark for mark in (*marks, stored_mark(wh)) if mark is not None]
    wh.write(MARK_TABLE, wh.spark.createDataFrame([(max(known, default=None),)], "high_water_mark timestamp_ntz"))


def parted_fact(wh: Warehouse, rows_per_part: int = ROWS_PER_PART) -> PartedTable:
    return PartedTable(wh, "factsales", "salesorderid", WAREHOUSE["factsales"], rows_per_part)


def merge_sales(sources: Mapping[str, DataFrame], wh: Warehouse, prior: Mapping[str, DataFrame] | None = None,
                since: dt.datetime | None = None, until: dt.datetime | None = None,
                rows_per_part: int = ROWS_PER_PART) -> list[int]:
    """Bring the fact up to date with the orders that changed; returns the parts written.

    Orders count as changed after ``since``, else after the stored mark; without either all are
    loaded. Source rows changed after ``until`` wait for a later run. The dimensions are upserted
    first, the mark is stored last: a run that stops between them is simply repeated, since merging
    the same changes twice alters nothing. ``prior`` is the starting state of the dimensions.
    """
    fact = parted_fact(wh, rows_per_part)
    since = since or (stored_mark(wh) if fact.exists() else None)
    header, detail = sources["order_header"], sources["order_detail"]
    # Read first, so that rows that arrive during the run are left for the next one.
    until = until or high_water_mark(header, detail).first()[0]
    if until is not None:
        header, detail = (t.where(F.col("modifieddate") <= _literal(until)) for t in (header, detail))
    loaded = run_star_load(ChainMap({"order_header": header, "order_detail": detail}, sources), wh, prior, DIMENSIONS_ONLY)

    if since is None or not fact.exists():
        orders = header.select("salesorderid").distinct()
    else:
        orders = cut_lineage(changed_orders(header, detail, since))
        header, detail = (t.join(orders, "salesorderid", "left_semi") for t in (header, detail))
    wh.write("sales_raw", extract_sales(header, detail))
    lines = load_fact_sales(wh.read("sales_raw", STAGING["sales_raw"]), loaded.dimensions(prior))
    written = fact.replace(orders, lines)
    store_mark(wh, high_water_mark(header, detail).first()[0])
    return written
