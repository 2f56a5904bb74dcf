"""Fact build cases on small made-up tables."""

from __future__ import annotations

import datetime as dt
import decimal

from starforge.plans.facts import Dimensions, load_fact_sales, load_fact_sales_lean
from starforge.plans.loads import SCRIPT, prior_state, run_star_load
from starforge.jobs import sources
from starforge.schemas import STAGING, WAREHOUSE
from starforge.sources import Warehouse

D = decimal.Decimal


def dims(spark):
    return Dimensions(
        dimdate=spark.createDataFrame(
            [(20240102, dt.date(2024, 1, 2), 2, "January", 1, 2024)], WAREHOUSE["dimdate"]),
        dimproduct=spark.createDataFrame([(7, 70, "p", "PN", D("1.0000"))], WAREHOUSE["dimproduct"]),
        dimcustomer=spark.createDataFrame([(8, 80, "c d", 5)], WAREHOUSE["dimcustomer"]),
        dimsalesterritory=spark.createDataFrame([(9, 5, "t", "US")], WAREHOUSE["dimsalesterritory"]),
    )


def line(order, detail, ts=dt.datetime(2024, 1, 2, 23, 59, 59), customer=80, territory=5,
         product=70):
    return (order, detail, ts, customer, territory, product, 2, D("3.5000"), D("7.000000"))


def test_line_missing_any_dimension_is_dropped(spark):
    staged = spark.createDataFrame([
        line(1, 11), line(2, 21, customer=81), line(3, 31, territory=None),
        line(4, 41, product=71), line(5, 51, ts=None), line(6, 61, ts=dt.datetime(2024, 1, 3)),
    ], STAGING["sales_raw"])
    rows = load_fact_sales(staged, dims(spark)).collect()
    assert [(r["salesorderid"], r["datekey"], r["productkey"], r["customerkey"], r["territorykey"])
            for r in rows] == [(1, 20240102, 7, 8, 9)]


def test_lean_fact_keeps_identical_rows(spark):
    staged = spark.createDataFrame([line(1, 11), line(2, 22)], STAGING["sales_raw"])
    rows = [tuple(r) for r in load_fact_sales_lean(staged, dims(spark)).collect()]
    assert len(rows) == 2 and rows[0] == rows[1]


def test_script_load_with_empty_date_dimension_gives_empty_fact(spark, sf0001, scratch):
    src = sources(spark, sf0001)
    prior = prior_state(src, ["prior_dim_product", "prior_dim_customer", "prior_dim_territory"])
    prior["dimdate"] = spark.createDataFrame([], WAREHOUSE["dimdate"])
    result = run_star_load(src, Warehouse(spark, scratch), prior, SCRIPT)
    assert result.fact.count() == 0
