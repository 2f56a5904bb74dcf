"""Dimension loads: staged rows -> next state of each warehouse dimension.

Each takes the current dimension and the staged batch and returns the next dimension.
Product, customer and territory are Type 1 (overwrite, no history); dates are insert-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import checked_int, clean_id, date_key, full_name
from starforge.operators.scd import insert_if_absent, scd1_upsert
from starforge.schemas import WAREHOUSE, conform


def product_source(product_raw: DataFrame) -> DataFrame:
    """The columns of a staged product that the dimension keeps."""
    return product_raw.select("productid", "productname", "productnumber", "listprice")


def load_dim_product(dim: DataFrame, product_raw: DataFrame, stats: dict | None = None,
                     small_batch: bool = False) -> DataFrame:
    """Upsert name, number and list price on ``productid``; category names are not kept."""
    nxt = scd1_upsert(conform(dim, WAREHOUSE["dimproduct"]), product_source(product_raw),
                      ["productid"], "productkey", ["productname", "productnumber", "listprice"],
                      stats, small_batch=small_batch)
    return conform(nxt, WAREHOUSE["dimproduct"])


def customer_source(customer_raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cleaned staged customers: integer ids (NULL/NaN -> 0, half away from zero) and a
    full name that is never NULL, or with ``strict`` NULL when either part is."""
    schema = customer_raw.schema
    return customer_raw.select(
        clean_id("customerid", schema["customerid"].dataType).alias("customerid"),
        full_name("firstname", "lastname", strict=strict).alias("fullname"),
        clean_id("territoryid", schema["territoryid"].dataType).alias("territoryid"))


def load_dim_customer(dim: DataFrame, customer_raw: DataFrame, strict: bool = False,
                      stats: dict | None = None, small_batch: bool = False) -> DataFrame:
    """Upsert full name and territory on the cleaned ``customerid``.

    Several staged customers whose ids clean to the same value (two missing ids both
    become 0) make the load fail, leaving the dimension as it was.
    """
    dim = dim.withColumn("customerid", checked_int("customerid"))
    nxt = scd1_upsert(conform(dim, WAREHOUSE["dimcustomer"]),
                      customer_source(customer_raw, strict),
                      ["customerid"], "customerkey", ["fullname", "territoryid"], stats,
                      small_batch=small_batch)
    return conform(nxt, WAREHOUSE["dimcustomer"])


def load_dim_customer_strict(dim: DataFrame, customer_raw: DataFrame) -> DataFrame:
    """As ``load_dim_customer``, but the full name is NULL when either name is NULL."""
    return load_dim_customer(dim, customer_raw, strict=True)


def territory_source(territory_raw: DataFrame) -> DataFrame:
    return territory_raw.select(
        "territoryid", "territoryname", F.col("countrycode").alias("countryregioncode"))


def load_dim_territory(dim: DataFrame, territory_raw: DataFrame,
                       stats: dict | None = None) -> DataFrame:
    """Upsert name and country code on ``territoryid``; staged NULLs overwrite too."""
    nxt = scd1_upsert(conform(dim, WAREHOUSE["dimsalesterritory"]), territory_source(territory_raw),
                      ["territoryid"], "territorykey", ["territoryname", "countryregioncode"],
                      stats)
    return conform(nxt, WAREHOUSE["dimsalesterritory"])


def date_source(date_raw: DataFrame) -> DataFrame:
    """Staged dates with their yyyymmdd key."""
    return conform(date_raw.withColumn("datekey", date_key("full_date")), WAREHOUSE["dimdate"])


def load_dim_date(dim: DataFrame, date_raw: DataFrame) -> DataFrame:
    """Add unseen dates; a known date is never changed (even a different month name)."""
    return insert_if_absent(conform(dim, WAREHOUSE["dimdate"]), date_source(date_raw), ["datekey"])
