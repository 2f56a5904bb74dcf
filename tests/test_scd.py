"""Type 1 upserts, insert-only loads and surrogate key numbering."""

from __future__ import annotations

import pytest

from starforge.operators import scd
from starforge.sources import Warehouse

DIM = "k long, id long, name string"
SRC = "id long, name string"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_overwrites_with_null_and_keeps_key(spark):
    target = spark.createDataFrame([(7, 1, "a")], DIM)
    source = spark.createDataFrame([(1, None)], SRC)
    out = scd.scd1_upsert(target, source, ["id"], "k", ["name"])
    assert rows(out, "k", "id", "name") == [(7, 1, None)]


def test_upsert_inserts_after_highest_key_and_keeps_target_only_rows(spark):
    target = spark.createDataFrame([(7, 1, "a"), (3, 9, "z")], DIM)
    source = spark.createDataFrame([(2, "b"), (5, "c")], SRC)
    out = scd.scd1_upsert(target, source, ["id"], "k", ["name"])
    assert rows(out, "k", "id", "name") == [(3, 9, "z"), (7, 1, "a"), (8, 2, "b"), (9, 5, "c")]


def test_upsert_with_empty_source_keeps_target(spark):
    target = spark.createDataFrame([(7, 1, "a")], DIM)
    out = scd.scd1_upsert(target, spark.createDataFrame([], SRC), ["id"], "k", ["name"])
    assert rows(out, "k", "id", "name") == [(7, 1, "a")]


def test_upsert_into_empty_target_numbers_from_one(spark):
    target = spark.createDataFrame([], DIM)
    source = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b")], SRC)
    out = scd.scd1_upsert(target, source, ["id"], "k", ["name"])
    assert rows(out, "k", "id") == [(1, 10), (2, 20), (3, 30)]


def test_upsert_twice_is_idempotent(spark):
    target = spark.createDataFrame([(7, 1, "a")], DIM)
    source = spark.createDataFrame([(1, "x"), (2, "b")], SRC)
    once = scd.scd1_upsert(target, source, ["id"], "k", ["name"])
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = scd.scd1_upsert(once, source, ["id"], "k", ["name"])
    assert rows(once, "*") == rows(twice, "*")


def test_repeated_source_key_fails_and_leaves_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("dim", spark.createDataFrame([(7, 1, "a")], DIM))
    source = spark.createDataFrame([(2, "b"), (2, "c")], SRC)
    with pytest.raises(Exception, match="duplicate key"):
        wh.write("dim", scd.scd1_upsert(wh.read("dim"), source, ["id"], "k", ["name"]))
    assert rows(wh.read("dim"), "k", "id", "name") == [(7, 1, "a")]


def test_bucketed_numbering_equals_global_numbering(spark, monkeypatch):
    # Sparse, clustered ids: a dense block, a far outlier and scattered values.
    ids = list(range(1000, 1600)) + [10**12] + [i * 7919 for i in range(1, 400)]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    out = scd.assign_surrogate_keys(df, "id", "k", start=100, rows_per_bucket=37)
    got = sorted((r["id"], r["k"]) for r in out.collect())
    expected = [(i, 100 + n + 1) for n, i in enumerate(sorted(set(ids)))]
    assert got == expected


def test_insert_if_absent_never_changes_known_rows(spark):
    target = spark.createDataFrame([(20240101, "Jan")], "datekey int, month_name string")
    source = spark.createDataFrame([(20240101, "January"), (20240102, "January"),
                                    (20240102, "January")], "datekey int, month_name string")
    out = scd.insert_if_absent(target, source, ["datekey"])
    assert rows(out, "*") == [(20240101, "Jan"), (20240102, "January")]


def test_classify_upsert_compares_null_as_equal(spark):
    target = spark.createDataFrame([(1, None), (2, "a"), (3, "x")], "id long, name string")
    source = spark.createDataFrame([(1, None), (2, "A"), (4, "n")], "id long, name string")
    out = scd.classify_upsert(target, source, ["id"], ["name"])
    assert rows(out, "id", "change") == [(1, "unchanged"), (2, "changed"), (3, "retained"),
                                        (4, "inserted")]


def test_duplicate_keys_lists_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    got = {tuple(r) for r in scd.duplicate_keys(df, ["id"]).collect()}
    assert got == {(1, 2), (None, 2)}


def test_small_batch_upsert_numbers_after_untouched_keys(spark):
    target = spark.createDataFrame([(1, 5, "a"), (100, 9, "z")], DIM)
    source = spark.createDataFrame([(5, "b"), (7, "n")], SRC)
    out = scd.scd1_upsert(target, source, ["id"], "k", ["name"], small_batch=True)
    assert rows(out, "k", "id", "name") == [(1, 5, "b"), (100, 9, "z"), (101, 7, "n")]


def test_null_id_is_rejected(spark):
    target = spark.createDataFrame([(1, 5, "a")], "k long, id long, name string")
    batch = spark.createDataFrame([(None, "x"), (6, "y")], "id long, name string")
    with pytest.raises(Exception, match="NULL key in upsert batch"):
        scd.scd1_upsert(target, batch, ["id"], "k", ["name"]).collect()
