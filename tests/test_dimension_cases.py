"""Dimension load cases on small made-up staging rows."""

from __future__ import annotations

import datetime as dt

import pytest

from starforge.plans import dimensions as dims
from starforge.plans import extract
from starforge.schemas import WAREHOUSE


def test_nan_and_null_customer_ids_collide_and_fail(spark):
    # Made-up staged customers whose ids arrived as floating point: NaN and NULL.
    staged = spark.createDataFrame([(float("nan"), "a", "b", 1.0), (None, "c", "d", 2.0)],
                                   "customerid double, firstname string, lastname string, "
                                   "territoryid double")
    empty = spark.createDataFrame([], WAREHOUSE["dimcustomer"])
    with pytest.raises(Exception, match="duplicate key"):
        dims.load_dim_customer(empty, staged).collect()


def test_missing_first_name_becomes_unknown_in_full_name(spark):
    customer = spark.createDataFrame([(11000, 5, None)],
                                     "customerid long, personid long, territoryid int")
    person = spark.createDataFrame([(5, None, "b")],
                                   "businessentityid long, firstname string, lastname string")
    staged = extract.extract_customer(customer, person)
    empty = spark.createDataFrame([], WAREHOUSE["dimcustomer"])
    row = dims.load_dim_customer(empty, staged).first()
    assert (row["customerid"], row["fullname"], row["territoryid"], row["customerkey"]) == (
        11000, "UNKNOWN b", 0, 1)


def test_strict_full_name_is_null_when_a_part_is(spark):
    customer = spark.createDataFrame([(11000, 5, 3)], "customerid long, personid long, territoryid int")
    person = spark.createDataFrame([(5, None, "b")],
                                   "businessentityid long, firstname string, lastname string")
    staged = extract.extract_customer_nullable(customer, person)
    prior = spark.createDataFrame([(42, 11000, "old", 9)], WAREHOUSE["dimcustomer"])
    row = dims.load_dim_customer_strict(prior, staged).first()
    assert (row["customerkey"], row["fullname"], row["territoryid"]) == (42, None, 3)


def test_known_date_keeps_its_month_name(spark):
    prior = spark.createDataFrame([(20240101, dt.date(2024, 1, 1), 1, "Jan", 1, 2024)],
                                  WAREHOUSE["dimdate"])
    header = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0),), (dt.datetime(2024, 1, 2, 23, 59, 59),), (None,)],
        "orderdate timestamp_ntz")
    out = sorted(tuple(r) for r in dims.load_dim_date(prior, extract.extract_date(header)).collect())
    assert [(r[0], r[3]) for r in out] == [(20240101, "Jan"), (20240102, "January")]
