"""Approximate reports stay within their stated error against exact brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge import jobs


def _star(spark, folder):
    t = jobs._star_tables(spark, folder)
    return t


def test_distinct_customers_within_five_percent(spark, sf001):
    t = _star(spark, sf001)
    exact = (t["factsales"].join(t["dimdate"], "datekey").join(t["dimsalesterritory"], "territorykey")
             .groupBy("territoryid", "calendar_year")
             .agg(F.countDistinct("customerkey").alias("exact")))
    est = jobs.distinct_customers_approx(spark, sf001)
    rows = est.join(exact, ["territoryid", "calendar_year"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["exact"] is not None and r["customers_estimate"] is not None
        assert abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_rank_within_one_percent(spark, sf001):
    t = _star(spark, sf001)
    est = {r["categoryname"]: r for r in jobs.linetotal_quantiles_by_category(spark, sf001).collect()}
    cats = (t["dimproduct"].select("productkey", "productid")
            .join(t["product_raw"].select("productid", "categoryname"), "productid", "left")
            .select("productkey", F.coalesce("categoryname", F.lit("UNKNOWN")).alias("categoryname")))
    lines = t["factsales"].select("productkey", "linetotal").join(cats, "productkey")
    by_cat: dict[str, list] = {}
    for r in lines.collect():
        by_cat.setdefault(r["categoryname"], []).append(r["linetotal"])
    assert set(by_cat) == set(est)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert est[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = est[cat][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, col, v)
            assert min(abs(r / n - q) for r in ranks) <= 0.01 + 1.0 / n


def test_frequent_products_meet_share_bounds(spark, sf001):
    detail = jobs.sources(spark, sf001)["order_detail"]
    n = detail.count()
    exact = {r["productid"]: r["count"] for r in detail.groupBy("productid").count().collect()}
    listed = {r["productid"]: r["line_estimate"] for r in jobs.frequent_products_approx(spark, sf001).collect()}
    for pid, c in exact.items():
        if pid is not None and c >= 0.01 * n:
            assert pid in listed
    for pid, est in listed.items():
        assert exact[pid] >= 0.005 * n
        assert abs(est - exact[pid]) <= 0.001 * n
