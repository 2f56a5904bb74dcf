"""Running totals, customers of any period and persons recorded twice, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.running import running_totals
from starforge.plans.active_customers import customers_in_periods, renew_summaries
from starforge.plans.duplicate_persons import duplicate_persons
from starforge.sources import Warehouse


def test_running_totals_of_a_hot_day(spark):
    rng = random.Random(4)
    # Two thirds of the rows are of one day, some lines are repeated.
    rows = [(rng.choice([5, 5, rng.randrange(10)]), rng.randrange(300), rng.randrange(-5, 100)) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "day int, line int, qty int").repartition(7)
    got = running_totals(frame, ["day", "line"], {"so_far": "qty"}, "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 3001))
    assert [(r["day"], r["line"]) for r in got] == sorted((day, line) for day, line, _ in rows)
    assert sorted((r["day"], r["line"], r["qty"]) for r in got) == sorted(rows)
    total = 0
    for r in got:
        total += r["qty"]
        assert r["so_far"] == total
    assert running_totals(frame.limit(0), ["day"], {"so_far": "qty"}, "n").count() == 0


def test_running_revenue_ends_with_the_totals(spark, sf0001):
    got = jobs.running_revenue(spark, sf0001)
    last = got.orderBy(F.desc("line_number")).first()
    fact = jobs.reloaded_star(spark, sf0001).fact
    assert tuple(fact.agg(F.count("*"), F.sum("orderqty"), F.sum("linetotal")).first()) == (
        last["line_number"], last["running_qty"], last["running_revenue"])


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_customers_of_any_period(spark, scratch):
    rng = random.Random(6)
    sold = {n: [int(rng.paretovariate(0.4)) % 20_000 for _ in range(rng.choice([0, 3, 400]))] for n in range(90)}
    dates = spark.createDataFrame([(n, day(n)) for n in range(90)], "datekey int, full_date date")

    def fact():
        return spark.createDataFrame([(n, c) for n, all_ in sold.items() for c in all_], "datekey int, customerkey long")

    wh = Warehouse(spark, scratch)
    assert renew_summaries(wh, fact(), dates) == [day(n) for n in range(90) if sold[n]]
    assert renew_summaries(wh, fact(), dates) == []
    full, empty = next(n for n in range(90) if sold[n]), next(n for n in range(90) if not sold[n])
    sold[full], sold[empty] = [], [1, 2]
    assert renew_summaries(wh, fact(), dates) == sorted([day(full), day(empty)])
    periods = [(first, last) for first in range(-3, 90, 7) for last in range(first, 95, 6)]
    frame = spark.createDataFrame([(day(a), day(b)) for a, b in periods], "first date, last date")
    got = {(r["first"], r["last"]): r["customers_estimate"] for r in customers_in_periods(wh, frame).collect()}
    for a, b in periods:
        exact = len({c for n in range(max(a, 0), min(b, 89) + 1) for c in sold[n]})
        assert got[day(a), day(b)] == pytest.approx(exact, rel=0.05), (a, b)


def test_rolling_customers(spark, sf0001):
    fact = jobs.reloaded_star(spark, sf0001)
    sold: dict = {}
    for row in fact.fact.join(fact.warehouse.read("dimdate"), "datekey").select("full_date", "customerkey").collect():
        sold.setdefault(row[0], set()).add(row[1])
    got = jobs.active_customers_rolling(spark, sf0001).collect()
    assert len(got) == 3 * len(sold)
    for r in got[::17]:
        first = r["full_date"] - dt.timedelta(days=r["days"] - 1)
        assert r["customers_estimate"] == pytest.approx(len(set().union(*(c for d, c in sold.items() if first <= d <= r["full_date"]))), rel=0.05)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_duplicate_persons_equal_brute_force(spark):
    # Made up: short names of few letters, so that many are one edit apart.
    rng = random.Random(2)
    people = [(k, "".join(rng.choices("abé", k=rng.randint(1, 3))), "".join(rng.choices("xy🙂", k=rng.randint(1, 4)))) for k in range(400)]
    people += [(400, " Anna  Maria ", "LONG" * 90), (401, "anna maria", "long" * 90 + "x"), (402, None, "x"), (403, " ", "x"), (404, "a", ""),
               *[(k, "Same", "Name") for k in range(500, 600)], (610, "same", "nam"), (5, "a", "x")]
    people = list({p[0]: p for p in people}.values())
    names = {k: " ".join(f"{a} {b}".lower().split()) for k, a, b in people if (a or "").strip() and (b or "").strip()}
    expected = {}
    for k, name in names.items():
        found = [m for m, other in names.items() if m < k and (other == name or one_edit(name, other))]
        if found:
            expected[k] = (min(found), int(names[min(found)] != name))
    got = duplicate_persons(spark.createDataFrame(people, "businessentityid long, firstname string, lastname string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == expected
