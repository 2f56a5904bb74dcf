"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import cut_lineage

PRODUCTS_PER_BLOCK = 1_000


def products_bought_together(order_detail: DataFrame, min_orders: int = 2,
                             products_per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together, with their lift.

    ``lift`` is how much more often than by chance the two meet. A product in fewer orders cannot
    be part of such a pair, so it is left out before orders are joined with themselves. Rows
    without an order or product name no purchase; an order without any product still counts in
    the total. An order with very many products is split into blocks of them, whose pairs are
    made by different tasks.
    """
    bought = cut_lineage(order_detail.select("salesorderid", "productid").where("salesorderid is not null").distinct())
    total = bought.agg(F.count_distinct("salesorderid").alias("total"))  # one row
    bought = bought.where("productid is not null")
    orders = bought.groupBy("productid").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    bought = bought.join(orders.select("productid"), "productid", "left_semi").select("salesorderid", "productid")
    blocks = F.ceil(F.count("*").over(Window.partitionBy("salesorderid")) / products_per_block)
    bought = bought.withColumn("blocks", blocks.cast("int"))
    own, every = F.pmod(F.xxhash64("productid"), "blocks").cast("int"), F.explode(F.expr("sequence(0, blocks - 1)"))
    sides = [bought.select("salesorderid", F.col("productid").alias(name), first.alias("block_a"), second.alias("block_b"))
             for name, first, second in (("productid_a", own, every), ("productid_b", every, own))]
    pairs = (sides[0].join(sides[1], ["salesorderid", "block_a", "block_b"])
             .where("productid_a < productid_b").groupBy("productid_a", "productid_b")
             .agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders))
    return (pairs.join(orders.toDF("productid_a", "orders_a"), "productid_a")
            .join(orders.toDF("productid_b", "orders_b"), "productid_b").join(F.broadcast(total))
            .select("productid_a", "productid_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("total")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
