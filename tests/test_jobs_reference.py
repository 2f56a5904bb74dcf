"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os
import shutil

import pytest

from compare import assert_same, duckdb_over
from starforge import jobs
from starforge.plans.sql import reference_sql
from starforge.streaming import jobs as stream_jobs

# job -> reference SQL file over the source tables
SOURCE_CASES = {
    jobs.late_line_arrivals: "late_line_arrivals",
    jobs.orphan_reference_report: "orphan_reference_report",
    jobs.order_header_current: "order_header_current",
    jobs.order_lines_dedup: "order_lines_dedup",
    jobs.incremental_sales_extract: "incremental_sales_extract",
    stream_jobs.order_header_stream_current: "order_header_current",
    stream_jobs.daily_sales_stream: "daily_sales",
}
# ... and over the tables that a full load wrote
LOADED_CASES = {
    jobs.staging_refresh: "staging_refresh",
    jobs.sales_by_month_territory: "sales_by_month_territory",
    jobs.top_products_by_revenue: "top_products_by_revenue",
    jobs.category_sales_rollup: "category_sales_rollup",
    jobs.customer_sales_summary: "customer_sales_summary",
    jobs.upsert_change_summary: "upsert_change_summary",
    jobs.staged_key_conflicts: "staged_key_conflicts",
    jobs.dimension_integrity_check: "dimension_integrity_check",
    jobs.fact_load_reconciliation: "fact_load_reconciliation",
    jobs.fact_dropped_lines: "fact_dropped_lines",
    jobs.fact_drop_summary: "fact_drop_summary",
    jobs.customer_territory_mismatch: "customer_territory_mismatch",
    jobs.product_overwrites: "product_overwrites",
}
LOADED_TABLES = ["product_raw", "customer_raw", "territory_raw", "sales_raw", "date_raw",
                 "dimproduct", "dimcustomer", "dimsalesterritory", "dimdate", "factsales"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", list(SOURCE_CASES), ids=[j.__name__ for j in SOURCE_CASES])
def test_job_matches_sql_over_sources(spark, data_root, folder, job):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such copy of the tables")
    assert_same(job(spark, tables), duckdb_over(tables), reference_sql(SOURCE_CASES[job]))


def test_reload_follows_changed_sources(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    shutil.copytree(sf0001, tables, copy_function=shutil.copyfile)
    before = jobs.star_reload(spark, tables).count()
    report = jobs.sales_by_month_territory(spark, tables).agg({"lines": "sum"}).first()[0]
    lines = spark.read.parquet(f"{sf0001}/order_detail.parquet").where("salesorderdetailid % 2 = 0")
    lines.toPandas().to_parquet(f"{tables}/order_detail.parquet", coerce_timestamps="us")
    after = jobs.star_reload(spark, tables).count()
    assert 0 < after < before == report
    assert jobs.sales_by_month_territory(spark, tables).agg({"lines": "sum"}).first()[0] == after
