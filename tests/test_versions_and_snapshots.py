"""Product versions as of the order date, and changes between stored snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.relational import as_of_lookup
from starforge.plans.snapshots import IDS_PER_RANGE, changed_ranges, snapshot_changes, store_snapshot
from starforge.sources import Warehouse


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_as_of_lookup_equals_brute_force(spark):
    versions = [(product, None if k == 0 and product % 2 else day(7 * k), 10 * product + k) for product in range(6) for k in range(5)]
    orders = [(product, day(d) - dt.timedelta(seconds=s), d) for product in range(7) for d in range(0, 40, 7) for s in (0, 1)]
    orders += [(None, day(3), 0), (1, None, 0)]
    expected = []
    for product, at, mark in orders:
        held = [(start or dt.datetime.min, key) for p, start, key in versions
                if p == product and (start is None or at is not None and start <= at)]
        expected += [(product, at, mark, max(held)[1])] if held else []
    facts = spark.createDataFrame(orders, "productid long, orderdate timestamp_ntz, mark int")
    frame = spark.createDataFrame(versions, "productid long, start timestamp_ntz, productkey long")
    for limit in (1 << 26, 0):  # broadcast, and by shuffle
        got = as_of_lookup(facts, frame, "productid", "orderdate", "start", ["productkey"], broadcast_max_bytes=limit)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_history_load_follows_changes(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    got = jobs.star_load_history(spark, sf0001, wh)
    rows = sorted(got.collect())
    plain = jobs.star_reload(spark, sf0001)
    own = ["productkey", "customerkey"]  # new members may be numbered differently
    assert (sorted(map(tuple, got.select([c for c in plain.columns if c not in own]).collect()))
            == sorted(map(tuple, plain.drop(*own).collect())))

    s = jobs.sources(spark, sf0001)
    prior = {r["productid"]: tuple(r)[2:] for r in s["prior_dim_product"].collect()}
    now = {r["productid"]: ((r["name"], r["productnumber"], r["listprice"]), r["modifieddate"]) for r in s["product"].collect()}
    lines = {}
    for r in wh.read("sales_raw").where("orderdate is not null").collect():
        lines[r["salesorderid"], r["salesorderdetailid"], r["orderdate"].date()] = r["productid"], r["orderdate"]
    changed = 0
    for r in rows:
        date = dt.datetime.strptime(str(r["datekey"]), "%Y%m%d").date()
        product, at = lines[r["salesorderid"], r["salesorderdetailid"], date]
        current, since = now.get(product, (None, None))
        old = prior.get(product)
        expected = current if old is None or current is not None and at >= since else old
        changed += old is not None and current is not None and old != current
        assert (r["productname"], r["productnumber"], r["listprice"]) == expected
    assert changed > 0
    assert sorted(jobs.star_load_history(spark, sf0001, wh).collect()) == rows  # loading again changes nothing


def test_snapshot_changes_apply_to_the_earlier_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    ids = F.col("id")
    before = spark.range(20 * IDS_PER_RANGE).select("id", (ids % 7).alias("a"), F.when(ids % 5 > 0, ids.cast("string")).alias("b"))
    after = (before.where("id not in (3, 4000)").withColumn("a", F.when(ids == 5, None).when(ids == 6, 99).otherwise(F.col("a")))
             .withColumn("b", F.when(ids == 10, "new").when(ids == 6, "x").otherwise(F.col("b")))
             .union(spark.createDataFrame([(-1, None, None), (10**9, 1, "z")], before.schema)))
    one, two, three = (store_snapshot(wh, "t", rows, "id") for rows in (before, after, before))
    got = {r["id"]: tuple(r)[1:] for r in snapshot_changes(wh, "t", "id", one, two).collect()}
    assert got == {3: ("delete", None, 3, "3"), 4000: ("delete", None, 3, None), 5: ("update", "a", None, None),
                   6: ("update", "a,b", 99, "x"), 10: ("update", "b", 3, "new"), -1: ("insert", None, None, None),
                   10**9: ("insert", None, 1, "z")}
    assert changed_ranges(wh, "t", one, two).count() == 4  # the other ranges aren't compared row by row
    back = {r["id"]: r["change"] for r in snapshot_changes(wh, "t", "id", two, three).collect()}
    swapped = {"insert": "delete", "delete": "insert", "update": "update"}
    assert back == {k: swapped[v[0]] for k, v in got.items()}
    assert snapshot_changes(wh, "t", "id", one, three).count() == 0
