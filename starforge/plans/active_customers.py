"""How many different customers bought in any period, answered from stored daily summaries.

A summary is a sketch of the customers of one day. Sketches can be merged, and a customer in both
counts once. After a load only the summaries of days whose sales changed are made anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage
from starforge.sources.warehouse import Warehouse

SUMMARIES = "customer_days"
SKETCH_SIZE = 14  # 2**14 registers: a standard error of 0.8%


def renew_summaries(wh: Warehouse, fact: DataFrame, dimdate: DataFrame) -> list:
    """Bring the stored summaries up to date with the fact; returns the days made anew or removed."""
    sales = fact.join(dimdate.select("datekey", "full_date"), "datekey").select("full_date", "customerkey")
    digest = F.sum(F.xxhash64("customerkey").cast("decimal(38,0)")).alias("digest")
    days = sales.groupBy("full_date").agg(F.count("*").alias("n"), digest)
    columns = ["full_date", "n", "digest"]
    stored = wh.read(SUMMARIES) if wh.exists(SUMMARIES) else None
    changed = days if stored is None else (
        days.exceptAll(stored.select(columns)).unionByName(stored.select(columns).exceptAll(days)))
    changed = cut_lineage(changed.select("full_date").distinct())
    found = sorted(row[0] for row in changed.collect())  # a row for each day
    if found or stored is None:
        made = sales.join(F.broadcast(changed), "full_date", "left_semi").groupBy("full_date").agg(
            F.count("*").alias("n"), digest, F.hll_sketch_agg("customerkey", F.lit(SKETCH_SIZE)).alias("customers"))
        wh.write(SUMMARIES, made if stored is None else stored.join(changed, "full_date", "left_anti").unionByName(made))
    return found


def _merged(one: str, other: str) -> Column:
    return F.coalesce(F.hll_union(one, other), one, other)


def customers_in_periods(wh: Warehouse, periods: DataFrame) -> DataFrame:
    """``periods`` (first and last day, both included) with ``customers_estimate``; 0 without sales.

    Summaries are merged for spans of 2, 4, 8 and more days. Two spans that may overlap cover any
    period, so its length doesn't matter.
    """
    days = F.datediff("last", "first") + 1
    periods = periods.withColumn("level", F.floor(F.log2(days.cast("double"))).cast("int"))
    longest = periods.agg(F.max("level")).first()[0] or 0
    span = cut_lineage(wh.read(SUMMARIES).select(F.col("full_date").alias("start"), "customers"))
    spans = span.withColumn("level", F.lit(0))
    for level in range(1, longest + 1):
        later = span.select(F.date_sub("start", 1 << (level - 1)).alias("start"), F.col("customers").alias("later"))
        span = cut_lineage(span.join(later, "start", "full_outer").select("start", _merged("customers", "later").alias("customers")))
        spans = spans.unionByName(span.withColumn("level", F.lit(level)))
    width = F.pow(F.lit(2), F.col("level")).cast("int")
    heads = spans.select("level", F.col("start").alias("first"), F.col("customers").alias("_head"))
    tails = spans.select("level", F.date_add("start", width - 1).alias("last"), F.col("customers").alias("_tail"))
    return (periods.join(heads, ["level", "first"], "left").join(tails, ["level", "last"], "left")
            .withColumn("customers_estimate", F.coalesce(F.hll_sketch_estimate(_merged("_head", "_tail")), F.lit(0)).cast("double"))
            .drop("level", "_head", "_tail"))


def rolling_customers(wh: Warehouse, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """The customers of the last 7, 30 and 365 days up to each day with sales."""
    periods = (wh.read(SUMMARIES).select(F.col("full_date").alias("last"), F.explode(F.array(*map(F.lit, lengths))).alias("days"))
               .withColumn("first", F.expr("date_sub(last, days - 1)")))
    return customers_in_periods(wh, periods).select(F.col("last").alias("full_date"), "days", "customers_estimate")
