"""How much of each product to hold per month, so that it covers demand nine times out of ten.

A product's usual demand is its mean over the year before. How far demand goes beyond it depends on how
much the product sells: a slow seller varies more for its size. So products are grouped by their
usual demand, and past months show the multiple of it that covered nine in ten cases of a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERED = 0.9
YEAR = 12      # months of which the mean is the usual demand
LEARNED = 12   # months from which the multiples are learned


def _size(usual) -> F.Column:
    """Groups by doubling usual demand; products without any are one group."""
    return F.when(usual > 0, F.floor(F.log2(usual))).otherwise(F.lit(-99)).cast("int")


def _usual(monthly: DataFrame, months: list[int]) -> DataFrame:
    """Each product's mean demand over the year before each of ``months``, which are numbered."""
    ends = F.explode(F.array(*map(F.lit, months))).alias("at")
    return (monthly.select("productid", "month", "demand", ends)
            .groupBy("productid", "at").agg((F.coalesce(
                F.sum(F.when((F.col("month") < F.col("at")) & (F.col("month") >= F.col("at") - YEAR), F.col("demand"))),
                F.lit(0)) / YEAR).alias("usual")))


def _levels(monthly: DataFrame, start: int) -> DataFrame:
    """``stock_level`` of every product for the months from ``start`` on, learned from those before."""
    learned = list(range(start - LEARNED, start))
    past = (_usual(monthly, learned)
            .join(monthly.where(F.col("month").isin(learned)).withColumnRenamed("month", "at"), ["productid", "at"], "left")
            .withColumn("demand", F.coalesce("demand", F.lit(0))).withColumn("size", _size(F.col("usual"))))
    # Where nothing sold in a year, the level itself is learned instead of a multiple.
    multiple = F.when(F.col("usual") > 0, F.col("demand") / F.col("usual")).otherwise(F.col("demand"))
    multiples = past.groupBy("size").agg(F.percentile_approx(multiple, COVERED, 10_000).alias("multiple"))  # a few dozen rows
    now = _usual(monthly, [start]).withColumn("size", _size(F.col("usual")))
    level = F.when(F.col("usual") > 0, F.col("usual") * F.col("multiple")).otherwise(F.col("multiple"))
    return now.join(F.broadcast(multiples), "size", "left").select("productid", F.coalesce(level, "usual").alias("stock_level"))


def product_stock_levels(sales: DataFrame) -> DataFrame:
    """Demand and stock level of each sold product in the last three months with sales and the next three.

    ``sales`` has productid, full_date and orderqty. The levels of the past months come from the sales
    before them only, so they show how well the method does; demand of the months to come is NULL.
    """
    monthly = (sales.groupBy("productid", (F.year("full_date") * 12 + F.month("full_date") - 1).alias("month"))
               .agg(F.sum("orderqty").cast("long").alias("demand")))
    last = monthly.agg(F.max("month")).first()[0]
    schema = "productid long, month date, demand long, stock_level double"
    if last is None:
        return sales.sparkSession.createDataFrame([], schema)
    parts = []
    for start in (last - 2, last + 1):
        # Products that sold later only are listed too, with what is learned for those without sales.
        levels = _levels(monthly.where(F.col("month") < start).unionByName(
            monthly.where(F.col("month") >= start).select("productid", F.lit(start).alias("month"), F.lit(0).cast("long").alias("demand"))), start)
        months = [(m, dt.date(m // 12, m % 12 + 1, 1)) for m in range(start, start + 3)]
        parts.append(levels.withColumn("at", F.explode(F.array(*[F.struct(F.lit(n).alias("number"), F.lit(day).alias("day")) for n, day in months]))))
    return (parts[0].unionByName(parts[1]).withColumn("month", F.col("at.number"))
            .join(monthly, ["productid", "month"], "left")
            .select("productid", F.col("at.day").alias("month"),
                    F.when(F.col("at.number") <= last, F.coalesce("demand", F.lit(0))).cast("long").alias("demand"),
                    F.col("stock_level").cast("double")))
