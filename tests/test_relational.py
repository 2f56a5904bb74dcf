"""Dimension lookups: broadcast, shuffle and hot-key split give the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from starforge import jobs
from starforge.operators.relational import (
    date_cast_join,
    hot_ids,
    hot_ids_by_column,
    left_join_hierarchy,
    lookup_key,
)
from starforge.plans import checks
from starforge.plans.checks import with_membership


@pytest.fixture
def facts(spark):
    # One id on most rows (a skewed key), a few others, an unknown id and a NULL.
    rows = [(i, 11003 if i % 3 else 100 + i % 7) for i in range(300)] + [(900, 42), (901, None)]
    return spark.createDataFrame(rows, "line long, customerid long")


@pytest.fixture
def dim(spark):
    return spark.createDataFrame([(11003, 1), *[(100 + j, 10 + j) for j in range(7)]],
                                 "customerid long, customerkey long")


def collect(df):
    return sorted((r["line"], r["customerkey"]) for r in df.collect())


@pytest.mark.parametrize("max_bytes", [10**9, 0])
def test_lookup_same_rows_broadcast_or_shuffle(facts, dim, max_bytes):
    out = lookup_key(facts, dim, "customerid", "customerid", "customerkey",
                     broadcast_max_bytes=max_bytes, min_share=0.2)
    expected = sorted((i, 1 if i % 3 else 10 + i % 7) for i in range(300))
    assert collect(out) == expected


def test_hot_ids_finds_skewed_key(facts):
    assert hot_ids(facts, "customerid", 0.5) == [11003]


def test_hierarchy_keeps_every_row(spark):
    product = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "productid long, sub int")
    sub = spark.createDataFrame([(10, 100, "Bikes"), (20, None, "Orphan")],
                                "sid int, cat int, subname string")
    cat = spark.createDataFrame([(100, "Things")], "cid int, catname string")
    out = left_join_hierarchy(product, [(sub, "sub", "sid"), (cat, "cat", "cid")])
    got = sorted((r["productid"], r["subname"], r["catname"]) for r in out.collect())
    assert got == [(1, "Bikes", "Things"), (2, "Orphan", None), (3, None, None)]


def test_date_join_uses_calendar_day(spark):
    facts = spark.createDataFrame([(1, dt.datetime(2024, 1, 2, 23, 59, 59))],
                                  "line long, orderdate timestamp_ntz")
    dates = spark.createDataFrame([(20240102, dt.date(2024, 1, 2))], "datekey int, full_date date")
    assert date_cast_join(facts, dates, "orderdate").first()["datekey"] == 20240102


@pytest.mark.parametrize("ids_rows", [None, 4, 10**9])
def test_membership_flags_agree_on_every_path(spark, ids_rows):
    # One id on two thirds of the rows, a NULL id, and ids listed twice.
    facts = spark.createDataFrame([(i, 7 if i % 3 else i % 11) for i in range(600)] + [(999, None)],
                                  "line long, pid long")
    ids = spark.createDataFrame([(7,), (1,), (2,), (3,), (7,)], "pid long")
    out = with_membership(facts, "pid", ids, "found", ids_rows)
    got = sorted((r["line"], r["found"]) for r in out.collect())
    expected = sorted([(i, (7 if i % 3 else i % 11) in (1, 2, 3, 7)) for i in range(600)]
                      + [(999, False)])
    assert got == expected


def test_drop_reasons_same_without_broadcasts(spark, sf0001, monkeypatch):
    t = jobs._star_tables(spark, sf0001)
    rows = jobs.reloaded_star(spark, sf0001).rows
    expected = sorted(tuple(r) for r in checks.fact_drop_reasons(t["sales_raw"], t, rows).collect())
    monkeypatch.setattr(checks, "BROADCAST_MAX_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted(tuple(r) for r in checks.fact_drop_reasons(t["sales_raw"], t, rows).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == expected and expected


def test_hot_ids_by_column_handles_dates_and_integers(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=0 if i % 2 else i % 50 + 1), 5 if i < 300 else i)
            for i in range(1000)]
    df = spark.createDataFrame(rows, "d date, pid long")
    hot = hot_ids_by_column(df, ["d", "pid"], min_share=0.2)
    assert hot == {"d": [dt.date(2024, 1, 1)], "pid": [5]}
