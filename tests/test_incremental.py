"""Incremental extract: changed lines after the mark, and the stored high-water mark."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import incremental
from starforge.plans.extract import extract_sales
from starforge.plans.facts import load_fact_sales
from starforge.plans.loads import prior_state
from starforge.sources import Warehouse
from starforge.sources.parts import PartedTable


def test_early_mark_equals_full_extract(spark, sf0001):
    src = jobs.sources(spark, sf0001)
    h, d = src["order_header"], src["order_detail"]
    got = incremental.changed_sales(h, d, dt.datetime(1900, 1, 1))
    assert sorted(got.collect()) == sorted(extract_sales(h, d).collect())


def test_line_or_header_change_selects_pair(spark):
    since = dt.datetime(2024, 7, 1)
    header = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 5, 3, dt.datetime(2024, 8, 1)),
         (2, dt.datetime(2024, 1, 1), 5, 3, dt.datetime(2024, 1, 2)),
         (3, dt.datetime(2024, 1, 1), 5, 3, dt.datetime(2024, 1, 2))],
        "salesorderid long, orderdate timestamp_ntz, customerid long, territoryid int, "
        "modifieddate timestamp_ntz")
    detail = spark.createDataFrame(
        [(1, 11, 7, 1, 1.0, 1.0, dt.datetime(2024, 1, 2)),
         (2, 21, 7, 1, 1.0, 1.0, dt.datetime(2024, 9, 1)),
         (2, 22, 7, 1, 1.0, 1.0, dt.datetime(2024, 1, 2)),
         (3, 31, 7, 1, 1.0, 1.0, dt.datetime(2024, 7, 1))],
        "salesorderid long, salesorderdetailid long, productid long, orderqty int, "
        "unitprice double, linetotal double, modifieddate timestamp_ntz")
    got = incremental.changed_sales(header, detail, since)
    assert sorted(r["salesorderdetailid"] for r in got.collect()) == [11, 21]


def test_stored_mark_is_used_next_time(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    first = jobs.incremental_sales_extract(spark, sf0001, warehouse=wh).count()
    mark = wh.read(incremental.MARK_TABLE).first()["high_water_mark"]
    src = jobs.sources(spark, sf0001)
    latest = (src["order_header"].select("modifieddate")
              .unionByName(src["order_detail"].select("modifieddate"))
              .agg(F.max("modifieddate")).first()[0])
    assert first > 0 and mark == latest
    assert jobs.incremental_sales_extract(spark, sf0001, warehouse=wh).count() == 0


def test_explicit_start_and_mark_that_never_moves_back(spark, sf0001, scratch):
    src = jobs.sources(spark, sf0001)
    whole = extract_sales(src["order_header"], src["order_detail"]).count()
    wh = Warehouse(spark, f"{scratch}/wh")
    assert jobs.incremental_sales_extract(spark, sf0001, wh, since=dt.datetime(1900, 1, 1)).count() == whole
    mark = wh.read(incremental.MARK_TABLE).first()[0]
    for name in ("order_header", "order_detail"):  # a run over empty tables
        src[name].limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert jobs.incremental_sales_extract(spark, f"{scratch}/empty", wh).count() == 0
    assert wh.read(incremental.MARK_TABLE).first()[0] == mark


def test_rows_beyond_the_mark_wait(spark):
    header = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 5, 3, dt.datetime(2024, 8, 1))],
        "salesorderid long, orderdate timestamp_ntz, customerid long, territoryid int, modifieddate timestamp_ntz")
    detail = spark.createDataFrame(
        [(1, k, 7, 1, 1.0, 1.0, dt.datetime(2024, 8, k)) for k in (1, 2)],
        "salesorderid long, salesorderdetailid long, productid long, orderqty int, "
        "unitprice double, linetotal double, modifieddate timestamp_ntz")
    got = incremental.changed_sales(header, detail, dt.datetime(2024, 7, 1), until=dt.datetime(2024, 8, 1))
    assert [r["salesorderdetailid"] for r in got.collect()] == [1]


def without_keys(fact) -> list[tuple]:
    """Fact rows with the ids behind their surrogate keys left out, sorted."""
    return sorted(map(tuple, fact.drop("productkey", "customerkey", "territorykey").collect()))


def test_merge_equals_a_reload_and_spares_other_parts(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    src = jobs.sources(spark, sf0001)
    prior = prior_state(src)
    since = dt.datetime(2024, 7, 1)
    incremental.merge_sales(src, wh, prior, until=since, rows_per_part=100)
    fact = incremental.parted_fact(wh)
    before, rows = fact.parts(), fact.read().collect()
    assert len(before) > 5 and wh.read(incremental.MARK_TABLE).first()[0] <= since

    written = incremental.merge_sales(src, wh, prior)
    after = fact.parts()
    assert {p for p in after if after[p] != before.get(p)} == set(written)
    changed = incremental.changed_orders(src["order_header"], src["order_detail"], since)
    ids = {r[0] for r in changed.collect()}
    assert {r for r in rows if r["salesorderid"] not in ids} == {r for r in fact.read().collect() if r["salesorderid"] not in ids}
    assert without_keys(fact.read()) == without_keys(jobs.star_reload(spark, sf0001))

    mark, merged = wh.read(incremental.MARK_TABLE).first()[0], sorted(fact.read().collect())
    assert incremental.merge_sales(src, wh, prior) == []  # nothing changed since
    incremental.merge_sales(src, wh, prior, since=since)  # the same changes again
    assert sorted(fact.read().collect()) == merged and wh.read(incremental.MARK_TABLE).first()[0] == mark


def test_failed_merge_leaves_fact_and_mark(spark, sf0001, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    src = jobs.sources(spark, sf0001)
    incremental.merge_sales(src, wh, prior_state(src), until=dt.datetime(2024, 7, 1))
    fact = incremental.parted_fact(wh)
    rows, mark = fact.read().count(), incremental.stored_mark(wh)
    broken = F.raise_error(F.lit("stopped")).cast("int")
    monkeypatch.setattr(incremental, "load_fact_sales", lambda lines, dims: load_fact_sales(lines, dims).withColumn("orderqty", broken))
    with pytest.raises(Exception, match="stopped"):
        incremental.merge_sales(src, wh, prior_state(src))
    assert fact.read().count() == rows and incremental.stored_mark(wh) == mark


def test_parts_without_rows(spark, scratch):
    table = PartedTable(Warehouse(spark, scratch), "t", "id", spark.range(1).schema)
    assert table.replace(spark.range(0), spark.range(0)) == [] and table.read().count() == 0
    table.replace(spark.range(5), spark.range(5))
    table.replace(spark.range(3), spark.range(1))  # ids 1 and 2 go
    assert sorted(r[0] for r in table.read().collect()) == [0, 3, 4]
    assert [r[0] for r in table.rows_of(spark.range(4, 9)).collect()] == [4]
