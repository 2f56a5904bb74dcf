"""Product history, products bought together, cohorts and database sources, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from starforge import jobs
from starforge.plans.baskets import products_bought_together
from starforge.plans.history import product_history
from starforge.sources import Warehouse

PRODUCT = "productid long, productname string, productnumber string, listprice decimal(19,4)"
LOADED, LATER = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def test_changed_product_gets_a_new_version(spark):
    prior = spark.createDataFrame(
        [(5, 1, "a", "x", Decimal(1)), (6, 2, "b", None, Decimal(2)), (9, 3, "c", "z", None)], f"productkey long, {PRODUCT}")
    products = spark.createDataFrame(
        [(1, "A", "x", Decimal(1)), (2, "b", None, Decimal(2)), (4, None, None, None)], PRODUCT)
    first = product_history(prior, products, LOADED)
    assert sorted((r[0], r[1], r[2], *r[5:]) for r in first.collect()) == [
        (5, 1, "a", None, LOADED, False), (6, 2, "b", None, None, True), (9, 3, "c", None, None, True),
        (10, 1, "A", LOADED, None, True), (11, 4, None, LOADED, None, True)]
    again = product_history(first, products, LATER)
    assert sorted(again.collect(), key=lambda r: r[0]) == sorted(first.collect(), key=lambda r: r[0])


def test_repeated_product_fails_and_history_is_kept(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    before = jobs.product_dimension_history(spark, sf0001, wh).count()
    product = jobs.sources(spark, sf0001)["product"].withColumnRenamed("name", "productname")
    with pytest.raises(Exception, match="duplicate key"):
        product_history(wh.read(jobs.PRODUCT_HISTORY_TABLE), product.union(product.limit(1)), LATER)
    assert jobs.product_dimension_history(spark, sf0001, wh, LATER).count() == before


def test_pairs_equal_brute_force(spark, sf0001):
    detail = jobs.sources(spark, sf0001)["order_detail"]
    odd = [(1, 7), (1, 7), (1, 8), (2, 8), (2, 7), (3, None), (None, 7), (None, 8), (4, 9)]
    for rows in (detail.select("salesorderid", "productid"), spark.createDataFrame(odd, "salesorderid long, productid long")):
        orders: dict = {}
        for order, product in rows.collect():
            if order is not None:
                orders.setdefault(order, set()).update({product} - {None})
        single = Counter(p for held in orders.values() for p in held)
        pairs = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
        wanted = {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b])))
                  for (a, b), n in pairs.items() if n >= 2}
        for products_per_block in (1000, 1):
            found = products_bought_together(rows, products_per_block=products_per_block).collect()
            assert {(r[0], r[1]): tuple(r[2:]) for r in found} == wanted and len(found) == len(wanted)
