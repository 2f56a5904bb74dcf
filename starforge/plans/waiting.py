"""Fact loads that keep lines with an unknown member waiting instead of dropping them.

Each load adds a batch of fact rows and replaces the table of waiting lines. Both count only once
the list of loads names them, which is written last. So a line is never both loaded and waiting,
also when a load stops half-way: its tables are then ignored and the load is simply repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.checks import with_drop_reason
from starforge.plans.facts import Dimensions, load_fact_sales
from starforge.schemas import STAGING, WAREHOUSE
from starforge.session import cut_lineage
from starforge.sources.warehouse import Warehouse

LOADS, ADDED, WAITING = "fact_loads", "factsales_added", "sales_waiting"


def _loads(wh: Warehouse) -> list:
    return sorted(wh.read(LOADS).collect()) if wh.exists(LOADS) else []  # one row for each load


def waiting_lines(wh: Warehouse) -> DataFrame:
    """The staged lines that wait, with the ``reason`` for it."""
    loads = _loads(wh)
    if loads:
        return wh.read(WAITING, version=loads[-1]["waiting"])
    return wh.spark.createDataFrame([], STAGING["sales_raw"]).withColumn("reason", F.lit(None).cast("string"))


def loaded_fact(wh: Warehouse) -> DataFrame:
    """All fact rows; ``was_waiting`` tells those whose member came late."""
    parts = [wh.spark.createDataFrame([], WAREHOUSE["factsales"]).withColumn("was_waiting", F.lit(False))]
    parts += [wh.read(ADDED, version=load["added"]).withColumn("was_waiting", F.lit(load["batch"] is None)) for load in _loads(wh)]
    return reduce(DataFrame.unionByName, parts)


def load_lines(wh: Warehouse, lines: DataFrame, dims: Dimensions, batch: str) -> None:
    """Load the staged ``lines`` whose members are all known; the others join those that wait.

    A ``batch`` that was loaded before is left alone, so a load can be repeated after a stop.
    """
    if batch not in {load["batch"] for load in _loads(wh)}:
        _load(wh, lines, dims, batch, waiting_lines(wh))


def load_waiting(wh: Warehouse, dims: Dimensions) -> None:
    """Load the waiting lines whose members have arrived; the others keep waiting."""
    _load(wh, waiting_lines(wh).drop("reason"), dims, None, None)


def _load(wh: Warehouse, lines: DataFrame, dims: Dimensions, batch: str | None, still: DataFrame | None) -> None:
    judged = cut_lineage(with_drop_reason(lines, vars(dims), dims.rows))
    waits = judged.where("reason is not null")
    added = wh.write(ADDED, load_fact_sales(judged.where("reason is null"), dims))
    waiting = wh.write(WAITING, waits if still is None else still.unionByName(waits))
    loads = _loads(wh)
    wh.write(LOADS, wh.spark.createDataFrame(
        [*map(tuple, loads), (len(loads), batch, added, waiting)], "number int, batch string, added int, waiting int").coalesce(1))
