"""Declared schemas of the source, staging and warehouse tables.

Sources are read with these schemas, so a value that does not fit its declared type
fails the read instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(19, 4)
AMOUNT = DecimalType(38, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Source tables of the operational database.
SOURCES: dict[str, StructType] = {
    "product_category": _schema(
        ("productcategoryid", IntegerType()), ("name", StringType()),
        ("modifieddate", TimestampNTZType())),
    "product_subcategory": _schema(
        ("productsubcategoryid", IntegerType()), ("productcategoryid", IntegerType()),
        ("name", StringType()), ("modifieddate", TimestampNTZType())),
    "sales_territory": _schema(
        ("territoryid", IntegerType()), ("name", StringType()),
        ("countryregioncode", StringType()), ("territorygroup", StringType()),
        ("modifieddate", TimestampNTZType())),
    "product": _schema(
        ("productid", LongType()), ("name", StringType()), ("productnumber", StringType()),
        ("color", StringType()), ("productsubcategoryid", IntegerType()),
        ("listprice", PRICE), ("sellstartdate", TimestampNTZType()),
        ("sellenddate", TimestampNTZType()), ("modifieddate", TimestampNTZType())),
    "person": _schema(
        ("businessentityid", LongType()), ("persontype", StringType()),
        ("firstname", StringType()), ("middlename", StringType()),
        ("lastname", StringType()), ("modifieddate", TimestampNTZType())),
    "sales_customer": _schema(
        ("customerid", LongType()), ("personid", LongType()), ("storeid", LongType()),
        ("territoryid", IntegerType()), ("accountnumber", StringType()),
        ("modifieddate", TimestampNTZType())),
    "order_header": _schema(
        ("salesorderid", LongType()), ("revisionnumber", ShortType()),
        ("orderdate", TimestampNTZType()), ("duedate", TimestampNTZType()),
        ("shipdate", TimestampNTZType()), ("status", ByteType()),
        ("customerid", LongType()), ("territoryid", IntegerType()),
        ("modifieddate", TimestampNTZType())),
    "order_detail": _schema(
        ("salesorderid", LongType()), ("salesorderdetailid", LongType()),
        ("carriertrackingnumber", StringType()), ("orderqty", IntegerType()),
        ("productid", LongType()), ("unitprice", PRICE), ("unitpricediscount", PRICE),
        ("linetotal", AMOUNT), ("modifieddate", TimestampNTZType())),
}

# The warehouse as a previous load left it.
PRIOR_DIMENSIONS: dict[str, StructType] = {
    "prior_dim_product": _schema(
        ("productkey", LongType()), ("productid", LongType()),
        ("productname", StringType()), ("productnumber", StringType()),
        ("listprice", PRICE)),
    "prior_dim_customer": _schema(
        ("customerkey", LongType()), ("customerid", LongType()),
        ("fullname", StringType()), ("territoryid", IntegerType())),
    "prior_dim_territory": _schema(
        ("territorykey", LongType()), ("territoryid", IntegerType()),
        ("territoryname", StringType()), ("countryregioncode", StringType())),
    "prior_dim_date": _schema(
        ("datekey", IntegerType()), ("full_date", DateType()),
        ("day_number_of_month", IntegerType()), ("month_name", StringType()),
        ("month_number_of_year", IntegerType()), ("calendar_year", IntegerType())),
}

# Staging tables: the latest full snapshot of each extract.
STAGING: dict[str, StructType] = {
    "product_raw": _schema(
        ("productid", LongType()), ("productname", StringType()),
        ("productnumber", StringType()), ("subcategoryname", StringType()),
        ("categoryname", StringType()), ("listprice", PRICE)),
    "customer_raw": _schema(
        ("customerid", LongType()), ("firstname", StringType()),
        ("lastname", StringType()), ("territoryid", IntegerType())),
    "territory_raw": _schema(
        ("territoryid", IntegerType()), ("territoryname", StringType()),
        ("countrycode", StringType())),
    "sales_raw": _schema(
        ("salesorderid", LongType()), ("salesorderdetailid", LongType()),
        ("orderdate", TimestampNTZType()), ("customerid", LongType()),
        ("territoryid", IntegerType()), ("productid", LongType()),
        ("orderqty", IntegerType()), ("unitprice", PRICE), ("linetotal", AMOUNT)),
    "date_raw": _schema(
        ("full_date", DateType()), ("day_number_of_month", IntegerType()),
        ("month_name", StringType()), ("month_number_of_year", IntegerType()),
        ("calendar_year", IntegerType())),
}

# Warehouse tables written by the loads.
WAREHOUSE: dict[str, StructType] = {
    "dimproduct": _schema(
        ("productkey", LongType()), ("productid", LongType()),
        ("productname", StringType()), ("productnumber", StringType()),
        ("listprice", PRICE)),
    "dimcustomer": _schema(
        ("customerkey", LongType()), ("customerid", IntegerType()),
        ("fullname", StringType()), ("territoryid", IntegerType())),
    "dimsalesterritory": _schema(
        ("territorykey", LongType()), ("territoryid", IntegerType()),
        ("territoryname", StringType()), ("countryregioncode", StringType())),
    "dimdate": _schema(
        ("datekey", IntegerType()), ("full_date", DateType()),
        ("day_number_of_month", IntegerType()), ("month_name", StringType()),
        ("month_number_of_year", IntegerType()), ("calendar_year", IntegerType())),
    "factsales": _schema(
        ("datekey", IntegerType()), ("productkey", LongType()),
        ("customerkey", LongType()), ("territorykey", LongType()),
        ("salesorderid", LongType()), ("salesorderdetailid", LongType()),
        ("orderqty", IntegerType()), ("unitprice", PRICE), ("linetotal", AMOUNT)),
    "factsales_lean": _schema(
        ("datekey", IntegerType()), ("productkey", LongType()),
        ("customerkey", LongType()), ("territorykey", LongType()),
        ("orderqty", IntegerType()), ("unitprice", PRICE), ("linetotal", AMOUNT)),
}
# The fact of a load that keeps product history.
WAREHOUSE["factsales_history"] = _schema(
    *[(f.name, f.dataType) for f in [*WAREHOUSE["factsales"].fields, *WAREHOUSE["dimproduct"].fields[2:]]])

# Which prior table seeds which warehouse dimension.
PRIOR_TO_DIMENSION = {
    "prior_dim_product": "dimproduct",
    "prior_dim_customer": "dimcustomer",
    "prior_dim_territory": "dimsalesterritory",
    "prior_dim_date": "dimdate",
}


def conform(df, schema: StructType):
    """Select the schema's columns in order, cast to its types (ANSI: bad values fail)."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
