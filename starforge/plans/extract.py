"""Extract steps: source tables -> staging tables.

Each function takes source DataFrames and returns the staged DataFrame in the staging
schema; writing it (all-or-nothing) is the caller's job. Text is copied exactly: no
trimming or case folding, and empty strings stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    cast_to_date,
    date_day,
    date_month,
    date_month_name,
    date_year,
    default_int,
    default_string,
)
from starforge.operators.relational import (
    filter_not_null,
    header_detail_join,
    inner_join_lookup,
    left_join_hierarchy,
)
from starforge.schemas import STAGING, conform


def extract_product(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Products flattened with subcategory and category names; a missing level is 'UNKNOWN'.

    The hierarchy levels are small, so Spark's size-checked automatic broadcast turns both
    left joins into map-side joins and the product scan runs in one stage.
    """
    sub = (subcategory.select(
        F.col("productsubcategoryid").alias("_sub_id"),
        F.col("productcategoryid").alias("_sub_cat_id"),
        F.col("name").alias("_sub_name")))
    cat = category.select(
        F.col("productcategoryid").alias("_cat_id"), F.col("name").alias("_cat_name"))
    flat = left_join_hierarchy(
        product.select("productid", "name", "productnumber", "productsubcategoryid", "listprice"),
        [(sub, "productsubcategoryid", "_sub_id"), (cat, "_sub_cat_id", "_cat_id")])
    return conform(flat.select(
        "productid",
        F.col("name").alias("productname"),
        "productnumber",
        default_string("_sub_name").alias("subcategoryname"),
        default_string("_cat_name").alias("categoryname"),
        "listprice"), STAGING["product_raw"])


def _customer_person(customer: DataFrame, person: DataFrame) -> DataFrame:
    c = customer.select("customerid", "personid", "territoryid")
    p = person.select("businessentityid", "firstname", "lastname")
    return inner_join_lookup(c, p, "personid", "businessentityid")


def extract_customer(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Customers with a contact person; NULL names become 'UNKNOWN', NULL territory 0."""
    joined = _customer_person(customer, person)
    return conform(joined.select(
        "customerid",
        default_string("firstname").alias("firstname"),
        default_string("lastname").alias("lastname"),
        default_int("territoryid").alias("territoryid")), STAGING["customer_raw"])


def extract_customer_nullable(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Customers with a contact person; names and territory copied, NULL staying NULL."""
    joined = _customer_person(customer, person)
    return conform(joined.select("customerid", "firstname", "lastname", "territoryid"),
                   STAGING["customer_raw"])


def extract_territory(territory: DataFrame) -> DataFrame:
    """Territories renamed to staging columns; NULL name or code becomes 'UNKNOWN'."""
    return conform(territory.select(
        "territoryid",
        default_string("name").alias("territoryname"),
        default_string("countryregioncode").alias("countrycode")), STAGING["territory_raw"])


def extract_territory_nullable(territory: DataFrame) -> DataFrame:
    """Territories renamed to staging columns, NULLs kept."""
    return conform(territory.select(
        "territoryid",
        F.col("name").alias("territoryname"),
        F.col("countryregioncode").alias("countrycode")), STAGING["territory_raw"])


def extract_sales(header: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per (header, line) pair with equal order id; nothing is deduplicated.

    A header sent twice yields each of its lines twice, as the source tables say.
    ``linetotal`` is copied as stored, never recomputed.
    """
    h = header.select("salesorderid", "orderdate", "customerid", "territoryid")
    d = detail.select("salesorderid", "salesorderdetailid", "productid", "orderqty",
                      "unitprice", "linetotal")
    return conform(header_detail_join(h, d, "salesorderid"), STAGING["sales_raw"])


def order_dates(header: DataFrame) -> DataFrame:
    """Distinct calendar dates of the non-NULL order timestamps."""
    return (filter_not_null(header.select("orderdate"), "orderdate")
            .select(cast_to_date("orderdate").alias("full_date")).distinct())


def with_date_parts(dates: DataFrame) -> DataFrame:
    """Day of month, English month name, month number and year of ``full_date``."""
    return conform(dates.select(
        "full_date",
        date_day("full_date").alias("day_number_of_month"),
        date_month_name("full_date").alias("month_name"),
        date_month("full_date").alias("month_number_of_year"),
        date_year("full_date").alias("calendar_year")), STAGING["date_raw"])


def extract_date(header: DataFrame) -> DataFrame:
    """Each calendar date that has an order, with its parts. Days without orders get no row.

    The distinct runs on the date alone, with map-side combining, so the shuffle carries
    at most one row per date per task; the parts are computed after it.
    """
    return with_date_parts(order_dates(header))
