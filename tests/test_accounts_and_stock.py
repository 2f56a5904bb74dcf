"""Account groups against brute force, and stock levels against what they would have cost."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans.account_groups import account_groups
from starforge.plans.stock_levels import product_stock_levels


def test_groups_follow_chains(spark):
    rng = random.Random(1)
    # A chain through 60 accounts, a store with 300, and random links.
    rows = [(k, k // 2, 1000 + (k + 1) // 2) for k in range(60)] + [(k, None, 5) for k in range(100, 400)]
    rows += [(k, rng.choice([None, rng.randrange(2000, 2300)]), rng.choice([None, rng.randrange(3000, 3300)])) for k in range(400, 700)]
    rows += [(900, 5, None), (901, None, None)]  # person 5 is in the chain, store 5 isn't the same
    group = {k: k for k, _, _ in rows}
    while True:
        before = dict(group)
        for column in (1, 2):
            least: dict = {}
            for row in rows:
                if row[column] is not None:
                    least[row[column]] = min(least.get(row[column], row[0]), group[row[0]])
            for row in rows:
                if row[column] is not None:
                    group[row[0]] = min(group[row[0]], least[row[column]])
        if group == before:
            break
    got = account_groups(spark.createDataFrame(rows, "customerid long, personid long, storeid long"))
    assert dict(map(tuple, got.collect())) == group


def test_group_sales_add_up(spark, sf0001):
    got = jobs.customer_account_groups(spark, sf0001).collect()
    customers = jobs.sources(spark, sf0001)["sales_customer"]
    star = jobs.reloaded_star(spark, sf0001)
    fact = (star.fact.join(star.warehouse.read("dimcustomer"), "customerkey")
            .join(customers.select("customerid"), "customerid", "left_semi"))
    assert sum(r["accounts"] for r in got) == customers.count()
    assert sum(r["revenue"] for r in got) == fact.agg(F.sum("linetotal")).first()[0]
    assert any(r["orders"] == 0 and r["revenue"] == Decimal(0) for r in got)


def cost(demand: int, held: float) -> float:
    return 9 * max(demand - held, 0) + max(held - demand, 0)


def test_stock_levels_beat_the_month_before(spark, data_root):
    for size in ("sf0.001", "sf0.01", "sf0.1"):
        folder = f"{data_root}/{size}"
        rows = jobs.product_stock_levels(spark, folder).collect()
        star = jobs.reloaded_star(spark, folder)
        monthly = {(r[0], r[1]): r[2] for r in star.fact.join(star.warehouse.read("dimdate"), "datekey")
                   .join(star.warehouse.read("dimproduct"), "productkey")
                   .groupBy("productid", F.trunc("full_date", "month")).agg(F.sum("orderqty")).collect()}
        months = sorted({r["month"] for r in rows})
        assert len(months) == 6 and len(rows) == 6 * len({product for product, _ in monthly})
        assert all(r["stock_level"] >= 0 for r in rows)
        past = [r for r in rows if r["demand"] is not None]
        assert {r["month"] for r in past} == set(months[:3]) and all(r["demand"] == monthly.get((r["productid"], r["month"]), 0) for r in past)
        before = max(month for _, month in monthly if month < months[0])
        assert sum(cost(r["demand"], r["stock_level"]) for r in past) <= sum(cost(r["demand"], monthly.get((r["productid"], before), 0)) for r in past)


def test_later_sales_leave_earlier_levels_alone(spark):
    rng = random.Random(3)
    rows = [(p, f"2023-{m:02d}-05", rng.randrange(1, 20)) for p in range(30) for m in range(1, 13) if rng.random() < 0.7]

    def levels(rows):
        sales = spark.createDataFrame(rows, "productid long, day string, orderqty int").withColumn("full_date", F.col("day").cast("date"))
        return {(r["productid"], r["month"]): r["stock_level"] for r in product_stock_levels(sales).collect() if r["demand"] is not None}

    assert levels(rows) == levels([(p, day, q * 5 if day >= "2023-10" else q) for p, day, q in rows])
    assert levels([]) == {}
