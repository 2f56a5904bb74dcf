"""Streaming loads: restarts neither lose nor repeat rows, and final tables equal batch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starforge.jobs import sources
from starforge.operators.dedup import latest_per_key
from starforge.operators.scd import scd1_upsert
from starforge.plans import dimensions as dims
from starforge.plans import extract
from starforge.plans.facts import Dimensions, load_fact_sales
from starforge.plans.loads import prior_state
from starforge.schemas import SOURCES, STAGING, WAREHOUSE, conform
from starforge.sources import Warehouse
from starforge.sources.parts import PartedTable
from starforge.streaming import loads


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders, one per arriving chunk."""
    chunked = df.withColumn("_chunk", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"chunk{i}")
        chunked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage_arrivals(paths: list[str], inbox: str, upto: int) -> None:
    """Move chunks into the watched folder, as files arriving over time."""
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{i}-{f}"))


def test_fact_append_survives_restart(spark, sf0001, scratch):
    src = sources(spark, sf0001)
    chunks = split_into_files(src["order_detail"], os.path.join(scratch, "chunks"), 4)
    inbox = os.path.join(scratch, "inbox")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    prior = {n: conform(df, WAREHOUSE[n]) for n, df in prior_state(src).items()}
    resolved = Dimensions(**prior)
    for upto in (2, 4):
        stage_arrivals(chunks, inbox, upto)
        stream = loads.stream_source(spark, inbox, SOURCES["order_detail"], max_files_per_trigger=1)
        loads.start_fact_append(stream, src["order_header"], resolved, wh).awaitTermination()
    got = as_set(loads.read_appended(wh, schema=WAREHOUSE["factsales"]))
    staged = extract.extract_sales(src["order_header"], src["order_detail"])
    expected = as_set(load_fact_sales(staged, resolved))
    assert got == expected


def test_product_upsert_stream_survives_restart(spark, sf0001, scratch):
    src = sources(spark, sf0001)
    chunks = split_into_files(src["product"], os.path.join(scratch, "chunks"), 3)
    inbox = os.path.join(scratch, "inbox")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    sub, cat = src["product_subcategory"], src["product_category"]

    def apply(current, batch):
        return dims.load_dim_product(current, extract.extract_product(batch, sub, cat))

    for upto in (1, 3):
        stage_arrivals(chunks, inbox, upto)
        stream = loads.stream_source(spark, inbox, SOURCES["product"], max_files_per_trigger=1)
        loads.start_dimension_upsert(stream, wh, "dimproduct", apply,
                                     src["prior_dim_product"], "productid").awaitTermination()
    got = {r["productid"]: r for r in PartedTable(wh, "dimproduct", "productid").read().collect()}
    batch = {r["productid"]: r for r in spark_batch_upsert(src).collect()}
    assert set(got) == set(batch)
    prior_keys = {r["productid"]: r["productkey"] for r in src["prior_dim_product"].collect()}
    for pid, row in got.items():
        assert (row["productname"], row["productnumber"], row["listprice"]) == (
            batch[pid]["productname"], batch[pid]["productnumber"], batch[pid]["listprice"])
        if pid in prior_keys:
            assert row["productkey"] == prior_keys[pid]
    assert len({r["productkey"] for r in got.values()}) == len(got)


def spark_batch_upsert(src):
    staged = extract.extract_product(src["product"], src["product_subcategory"],
                                     src["product_category"])
    return dims.load_dim_product(src["prior_dim_product"], staged)


def test_latest_revision_stream_ignores_arrival_order(spark, sf0001, scratch):
    src = sources(spark, sf0001)
    chunks = split_into_files(src["order_header"], os.path.join(scratch, "chunks"), 3)
    inbox = os.path.join(scratch, "inbox")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for upto in (2, 3):
        stage_arrivals(chunks, inbox, upto)
        stream = loads.stream_source(spark, inbox, SOURCES["order_header"], max_files_per_trigger=1)
        loads.start_latest_revision(stream, wh).awaitTermination()
    expected = latest_per_key(src["order_header"], "salesorderid", "revisionnumber")
    assert as_set(PartedTable(wh, "order_header_current", "salesorderid").read()) == as_set(expected)


def test_daily_totals_stream_counts_each_line_once(spark, sf0001, scratch):
    src = sources(spark, sf0001)
    chunks = split_into_files(src["order_detail"], os.path.join(scratch, "chunks"), 3)
    inbox = os.path.join(scratch, "inbox")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for upto in (1, 3):
        stage_arrivals(chunks, inbox, upto)
        stream = loads.stream_source(spark, inbox, SOURCES["order_detail"], max_files_per_trigger=1)
        loads.start_daily_totals(stream, src["order_header"], wh).awaitTermination()
    expected = loads.daily_totals(src["order_detail"], src["order_header"])
    assert as_set(wh.read("daily_sales")) == as_set(expected)


def test_customer_upsert_stream_survives_restart(spark, sf0001, scratch):
    src = sources(spark, sf0001)
    chunks = split_into_files(src["sales_customer"], os.path.join(scratch, "chunks"), 3)
    inbox = os.path.join(scratch, "inbox")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    person = src["person"]

    def apply(current, batch):
        return dims.load_dim_customer(current, extract.extract_customer(batch, person),
                                      small_batch=True)

    for upto in (2, 3):
        stage_arrivals(chunks, inbox, upto)
        stream = loads.stream_source(spark, inbox, SOURCES["sales_customer"], max_files_per_trigger=1)
        loads.start_dimension_upsert(stream, wh, "dimcustomer", apply,
                                     src["prior_dim_customer"], "customerid").awaitTermination()
    got = {r["customerid"]: r for r in PartedTable(wh, "dimcustomer", "customerid").read().collect()}
    batch = {r["customerid"]: r for r in dims.load_dim_customer(
        src["prior_dim_customer"], extract.extract_customer(src["sales_customer"], person)).collect()}
    assert set(got) == set(batch)
    prior_keys = {r["customerid"]: r["customerkey"] for r in src["prior_dim_customer"].collect()}
    for cid, row in got.items():
        assert (row["fullname"], row["territoryid"]) == (batch[cid]["fullname"], batch[cid]["territoryid"])
        if cid in prior_keys:
            assert row["customerkey"] == prior_keys[cid]
    assert len({r["customerkey"] for r in got.values()}) == len(got)


def test_last_of_repeated_ids_in_a_batch_counts(spark, scratch):
    schema = "productid long, productname string, modifieddate timestamp_ntz"
    spark.createDataFrame([(1, "old", dt.datetime(2024, 1, 1)), (1, "new", dt.datetime(2024, 1, 2))],
                          schema).coalesce(1).write.parquet(f"{scratch}/in")
    wh = Warehouse(spark, f"{scratch}/wh")
    empty = spark.createDataFrame([], "productkey long, productid long, productname string")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    loads.start_dimension_upsert(
        stream, wh, "d", lambda current, batch: scd1_upsert(current, batch, ["productid"], "productkey", ["productname"]),
        empty, "productid").awaitTermination()
    assert [(r["productkey"], r["productid"], r["productname"]) for r in PartedTable(wh, "d", "productid").read().collect()] == [(1, 1, "new")]


def test_headers_and_lines_may_come_in_any_order(spark, sf0001, scratch):
    src = sources(spark, sf0001)
    expected = as_set(extract.extract_sales(src["order_header"], src["order_detail"]))
    chunks = {name: split_into_files(src[name], os.path.join(scratch, name), 3) for name in ("order_header", "order_detail")}
    # What has arrived of either table before each run; every run but the first is a restart.
    for case, arrivals in enumerate([((3, 0), (3, 3)), ((0, 2), (3, 3)), ((1, 2), (2, 2), (3, 3))]):
        wh = Warehouse(spark, os.path.join(scratch, f"wh{case}"))
        for upto in arrivals:
            streams = []
            for name, n in zip(chunks, upto, strict=True):
                inbox = os.path.join(scratch, f"inbox{case}", name)
                stage_arrivals(chunks[name], inbox, n)
                streams.append(loads.stream_source(spark, inbox, SOURCES[name], max_files_per_trigger=2))
            loads.start_sales_extract(*streams, wh).awaitTermination()
        assert as_set(loads.read_appended(wh, "sales_raw_stream", STAGING["sales_raw"])) == expected


def test_small_batch_leaves_other_parts_alone(spark, scratch):
    schema = "productid long, productname string, modifieddate timestamp_ntz"
    wh = Warehouse(spark, f"{scratch}/wh")
    initial = spark.range(1000).selectExpr("id + 5000 AS productkey", "id AS productid", "'old' AS productname")
    dimension = PartedTable(wh, "d", "productid")
    current = PartedTable(wh, "c", "productid")
    folders = []
    for turn, ids in enumerate([range(0, 1000, 10), (450, 451, 2000)]):
        rows = [(k, f"new{turn}", dt.datetime(2024, 1, 1 + turn)) for k in ids]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

        def stream():
            return spark.readStream.schema(schema).parquet(f"{scratch}/in")

        loads.start_dimension_upsert(
            stream(), wh, "d", lambda now, batch: scd1_upsert(now, batch, ["productid"], "productkey", ["productname"], small_batch=True),
            initial, "productid", rows_per_part=100).awaitTermination()
        loads.start_latest_revision(stream(), wh, "c", "productid", "modifieddate", rows_per_part=10).awaitTermination()
        folders.append([set(table.parts().items()) for table in (dimension, current)])
    assert [len(before - after) for before, after in zip(*folders, strict=True)] == [1, 1]
    got = {r["productid"]: (r["productkey"], r["productname"]) for r in dimension.read().collect()}
    assert len(got) == 1001 and got[450] == (5450, "new1") and got[460] == (5460, "new0") and got[7] == (5007, "old")
    assert got[2000] == (6000, "new1")
    assert current.read().count() == 102


def test_a_new_table_has_no_rows_to_look_for(spark, scratch):
    table = PartedTable(Warehouse(spark, f"{scratch}/wh"), "new", "productid", "productid long, productname string")
    unread = spark.range(3).select(F.raise_error(F.lit("keys were gathered")).cast("long").alias("productid"))
    assert table.rows_of(unread).columns == ["productid", "productname"]
