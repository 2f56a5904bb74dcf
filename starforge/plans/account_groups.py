"""Customer accounts that belong together through shared persons and stores, and what they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.schemas import AMOUNT


def account_groups(customers: DataFrame) -> DataFrame:
    """``group_id``, the smallest customerid of its group, for each ``customerid``.

    Customers with the same person or the same store are linked, also through others. Each is linked
    to the first of its person and store only, so a store with many accounts adds a link for each, not for each pair.
    """
    links = None
    for shared in ("personid", "storeid"):
        first = customers.where(F.col(shared).isNotNull()).groupBy(shared).agg(F.min("customerid").alias("first_id"))
        found = customers.join(first, shared).select("customerid", "first_id")
        links = found if links is None else links.unionByName(found)
    groups = connected_components(links).toDF("customerid", "group_id")
    return (customers.select("customerid").join(groups, "customerid", "left")
            .select("customerid", F.coalesce("group_id", "customerid").alias("group_id")))


def account_group_sales(customers: DataFrame, fact: DataFrame, dimcustomer: DataFrame) -> DataFrame:
    """Per group its number of accounts and the orders and revenue of all of them; 0 without sales."""
    groups = account_groups(customers)
    # The fact shrinks to one row for each customer and order before it is joined.
    bought = (fact.groupBy("customerkey", "salesorderid").agg(F.sum("linetotal").alias("revenue"))
              .join(dimcustomer.select("customerkey", F.col("customerid").cast("long")), "customerkey").join(groups, "customerid")
              .groupBy("group_id", "salesorderid").agg(F.sum("revenue").alias("revenue"))
              .groupBy("group_id").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    return (groups.groupBy("group_id").agg(F.count("*").alias("accounts")).join(bought, "group_id", "left")
            .select("group_id", "accounts", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue")))
