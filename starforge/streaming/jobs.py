"""Runnable streaming jobs over a folder of source tables (``<folder>/<table>.parquet``).

Each reads one table as a stream, runs until everything available has been processed
(``availableNow``), and returns the resulting table read back from the warehouse, which
is created under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs import fresh_warehouse, sources
from starforge.plans import dimensions as dims
from starforge.plans import extract
from starforge.plans.facts import Dimensions
from starforge.plans.loads import count_rows, prior_state
from starforge.schemas import SOURCES, STAGING, WAREHOUSE, conform
from starforge.sources.parts import PartedTable
from starforge.streaming import loads


def _stream(spark: SparkSession, src, name: str) -> DataFrame:
    return loads.stream_source(spark, src.path(name), SOURCES[name])


def sales_stream_fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines streamed into the fact against the prior dimensions."""
    src = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, "sales_stream_fact_append")
    prior = {n: conform(df, WAREHOUSE[n]) for n, df in prior_state(src).items()}
    resolved = Dimensions(**prior, rows=count_rows(prior))
    loads.start_fact_append(_stream(spark, src, "order_detail"), src["order_header"], resolved,
                            wh).awaitTermination()
    return loads.read_appended(wh, schema=WAREHOUSE["factsales"])


def sales_two_stream_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales lines staged live from a stream of order headers and one of order lines."""
    src = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, "sales_two_stream_extract")
    loads.start_sales_extract(_stream(spark, src, "order_header"), _stream(spark, src, "order_detail"), wh).awaitTermination()
    return loads.read_appended(wh, "sales_raw_stream", STAGING["sales_raw"])


def product_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products streamed, flattened with their hierarchy and upserted into dimproduct."""
    src = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, "product_stream_upsert")
    sub, cat = src["product_subcategory"], src["product_category"]

    def apply(current: DataFrame, batch: DataFrame) -> DataFrame:
        return dims.load_dim_product(current, extract.extract_product(batch, sub, cat),
                                     small_batch=True)

    loads.start_dimension_upsert(_stream(spark, src, "product"), wh, "dimproduct", apply,
                                 src["prior_dim_product"], "productid").awaitTermination()
    return PartedTable(wh, "dimproduct", "productid", WAREHOUSE["dimproduct"]).read()


def customer_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers streamed, given their person's name and upserted into dimcustomer."""
    src = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, "customer_stream_upsert")
    person = src["person"]

    def apply(current: DataFrame, batch: DataFrame) -> DataFrame:
        return dims.load_dim_customer(current, extract.extract_customer(batch, person),
                                      small_batch=True)

    loads.start_dimension_upsert(_stream(spark, src, "sales_customer"), wh, "dimcustomer", apply,
                                 src["prior_dim_customer"], "customerid").awaitTermination()
    return PartedTable(wh, "dimcustomer", "customerid", WAREHOUSE["dimcustomer"]).read()


def order_header_stream_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order headers streamed into one current row per order, highest revision winning."""
    src = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, "order_header_stream_current")
    loads.start_latest_revision(_stream(spark, src, "order_header"), wh).awaitTermination()
    return PartedTable(wh, "order_header_current", "salesorderid", SOURCES["order_header"]).read()


def daily_sales_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running daily totals of streamed order lines by order date."""
    src = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, "daily_sales_stream")
    loads.start_daily_totals(_stream(spark, src, "order_detail"), src["order_header"],
                             wh).awaitTermination()
    return wh.read("daily_sales")
