"""The product dimension with history: a change closes a version and opens the next.

The fact of a load with history takes from it what held when a line was ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.relational import as_of_lookup, date_cast_join, star_key_lookup
from starforge.operators.scd import assign_surrogate_keys, single_row_per_key
from starforge.plans.facts import Dimensions
from starforge.schemas import WAREHOUSE, conform
from starforge.session import cut_lineage

VALUES = ["productname", "productnumber", "listprice"]
COLUMNS = ["productkey", "productid", *VALUES, "valid_from", "valid_to", "is_current"]


def product_history(prior: DataFrame, products: DataFrame, load_time: dt.datetime | str) -> DataFrame:
    """The next state of the dimension, one row per version of a product.

    ``prior`` is an earlier result, or a dimension without history, whose rows then all count as
    open. ``products`` holds productid and the values. A product that is missing there stays open.
    A productid that is NULL or repeated, in ``products`` or among the open versions, fails the load.

    Changes hold from ``load_time`` on, or from the moment in the column of ``products`` that it names.
    In the second case a product's first version has no start, as it held for all that came before.
    """
    never = F.lit(None).cast("timestamp_ntz")
    if "is_current" not in prior.columns:
        prior = prior.withColumns({"valid_from": never, "valid_to": never, "is_current": F.lit(True)})
    dated = isinstance(load_time, str)
    now = F.col(load_time) if dated else F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")
    products = products.withColumn("changed_at", now)
    old = single_row_per_key(prior.where("is_current"), ["productid"], ["productkey", *VALUES, "valid_from"]).alias("old")
    new = single_row_per_key(products, ["productid"], [*VALUES, "changed_at"]).alias("new")
    same = F.lit(True)
    for name in VALUES:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    known, sent = (F.coalesce(f"{side}._present", F.lit(False)) for side in ("old", "new"))
    # Computed once, so that a repeated id fails here, before anything is written.
    both = cut_lineage(old.join(new, "productid", "full_outer").select(
        "productid", F.struct("old.productkey", *[f"old.{name}" for name in VALUES], "old.valid_from").alias("old"),
        F.struct(*[f"new.{name}" for name in VALUES]).alias("new"), known.alias("known"),
        F.greatest("new.changed_at", "old.valid_from").alias("changed_at"), (sent & ~(known & same)).alias("added")))
    kept = both.where("known").select(
        "productid", "old.*", F.when(F.col("added"), F.col("changed_at")).alias("valid_to"), (~F.col("added")).alias("is_current"))
    top = prior.agg(F.max("productkey")).first()[0] or 0
    start = F.when(F.col("known") | F.lit(not dated), F.col("changed_at")).alias("valid_from")
    added = assign_surrogate_keys(both.where("added").select("productid", "new.*", start), "productid", "productkey", top)
    added = added.withColumns({"valid_to": never, "is_current": F.lit(True)})
    closed = prior.where("not is_current")
    return closed.select(*COLUMNS).unionByName(kept.select(*COLUMNS)).unionByName(added.select(*COLUMNS))


def load_fact_with_history(sales_raw: DataFrame, dims: Dimensions, versions: DataFrame) -> DataFrame:
    """The fact with the product key, name, number and list price that held at the order date."""
    lines = date_cast_join(sales_raw, dims.dimdate, "orderdate", dim_rows=dims.count("dimdate"))
    lines = star_key_lookup(lines, [
        (dims.dimsalesterritory, "territoryid", "territoryid", "territorykey", dims.count("dimsalesterritory")),
        (dims.dimcustomer, "customerid", "customerid", "customerkey", dims.count("dimcustomer"))])
    lines = as_of_lookup(lines, versions, "productid", "orderdate", "valid_from", ["productkey", *VALUES])
    return conform(lines, WAREHOUSE["factsales_history"])
