"""Runnable jobs: each takes a SparkSession and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write tables create a fresh warehouse under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back from storage.
Reports over the reloaded star share one load per session and source folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dedup import latest_per_key, one_row_per_key
from starforge.operators.running import running_totals
from starforge.operators.sketches import heavy_hitters
from starforge.plans import active_customers, baskets, checks, extract, history, incremental, reports, stock_levels, waiting
from starforge.plans import dimensions as dims
from starforge.plans.account_groups import account_group_sales
from starforge.plans.duplicate_persons import duplicate_persons as find_duplicate_persons
from starforge.plans.facts import Dimensions
from starforge.plans.facts import load_fact_sales as build_fact
from starforge.plans.facts import load_fact_sales_lean as build_fact_lean
from starforge.plans.loads import (
    DIMENSIONS_ONLY,
    FULL,
    LEAN,
    SCRIPT,
    LoadResult,
    LoadStopped,
    count_rows,
    prior_state,
    run_star_load,
    staged_extracts,
    write_staging,
)
from starforge.schemas import AMOUNT, WAREHOUSE, conform
from starforge.session import new_work_dir
from starforge.sources import ParquetSources, Warehouse
from starforge.sources.parts import ROWS_PER_PART
from starforge.sources.jdbc import JdbcConnection, JdbcSources, jdbc_table_scan, publish_tables

# Share of order lines from which a product counts as a heavy hitter.
FREQUENT_PRODUCT_SHARE = 0.01


def sources(spark: SparkSession, sf_dir: str) -> ParquetSources:
    return ParquetSources(spark, sf_dir)


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def _write_and_read(spark: SparkSession, label: str, table: str, df: DataFrame) -> DataFrame:
    wh = fresh_warehouse(spark, label)
    wh.write(table, df)
    return wh.read(table)


# -- reloaded star shared by the reports ----------------------------------------------
_RELOADED: dict[tuple[str, str], tuple[list, LoadResult]] = {}


def _source_files(spark: SparkSession, sf_dir: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file under the source folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sf_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def _reload(spark: SparkSession, sf_dir: str) -> LoadResult:
    files = _source_files(spark, sf_dir)  # before the load: a change during it causes another one
    src = sources(spark, sf_dir)
    result = run_star_load(src, fresh_warehouse(spark, "star_reload"), prior=prior_state(src))
    _RELOADED[spark.sparkContext.applicationId, sf_dir] = files, result
    return result


def reloaded_star(spark: SparkSession, sf_dir: str) -> LoadResult:
    """A full load over the prior warehouse state, shared while the source files stay the same."""
    files, result = _RELOADED.get((spark.sparkContext.applicationId, sf_dir), (None, None))
    if result is None or files != _source_files(spark, sf_dir) or not result.warehouse.exists("factsales"):
        return _reload(spark, sf_dir)
    return result


def _star_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    res = reloaded_star(spark, sf_dir)
    wh = res.warehouse
    names = ["dimproduct", "dimcustomer", "dimsalesterritory", "dimdate", "factsales"]
    out = {n: wh.read(n, WAREHOUSE[n]) for n in names}
    out["product_raw"] = wh.read("product_raw")
    out["sales_raw"] = wh.read("sales_raw")
    return out


# -- extracts -----------------------------------------------------------------------
def extract_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage products with subcategory and category names ('UNKNOWN' when missing)."""
    s = sources(spark, sf_dir)
    return _write_and_read(spark, "extract_product", "product_raw", extract.extract_product(
        s["product"], s["product_subcategory"], s["product_category"]))


def extract_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage customers that have a person, names and territory defaulted."""
    s = sources(spark, sf_dir)
    return _write_and_read(spark, "extract_customer", "customer_raw",
                           extract.extract_customer(s["sales_customer"], s["person"]))


def extract_customer_nullable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage customers that have a person, NULLs kept."""
    s = sources(spark, sf_dir)
    return _write_and_read(spark, "extract_customer_nullable", "customer_raw",
                           extract.extract_customer_nullable(s["sales_customer"], s["person"]))


def extract_territory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage territories, NULL name or code labelled 'UNKNOWN'."""
    s = sources(spark, sf_dir)
    return _write_and_read(spark, "extract_territory", "territory_raw",
                           extract.extract_territory(s["sales_territory"]))


def extract_territory_nullable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage territories, NULLs kept."""
    s = sources(spark, sf_dir)
    return _write_and_read(spark, "extract_territory_nullable", "territory_raw",
                           extract.extract_territory_nullable(s["sales_territory"]))


def extract_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every (header, line) pair of equal order id."""
    s = sources(spark, sf_dir)
    return _write_and_read(spark, "extract_sales", "sales_raw",
                           extract.extract_sales(s["order_header"], s["order_detail"]))


def extract_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage each calendar date that has an order, with its parts."""
    s = sources(spark, sf_dir)
    return _write_and_read(spark, "extract_date", "date_raw", extract.extract_date(s["order_header"]))


def staging_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the five staging tables, each replaced whole; report the rows written.

    The extracts run as independent concurrent jobs: one failing leaves the others
    written and its own previous table current.
    """
    wh = fresh_warehouse(spark, "staging_refresh")
    versions = write_staging(sources(spark, sf_dir), wh, FULL)
    written = [wh.read(name).agg(F.lit(name).alias("staging_table"),
                                 F.count(F.lit(1)).cast("long").alias("rows_written"))
               for name in versions]
    out = written[0]
    for df in written[1:]:
        out = out.unionByName(df)
    return out


# -- dimension loads over the prior warehouse state -------------------------------------
def _dimension_job(spark, label, table, build) -> DataFrame:
    wh = fresh_warehouse(spark, label)
    wh.write(table, build())
    return wh.read(table, WAREHOUSE[table])


def load_dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert staged products into the prior product dimension."""
    s = sources(spark, sf_dir)
    staged = extract.extract_product(s["product"], s["product_subcategory"], s["product_category"])
    return _dimension_job(spark, "load_dim_product", "dimproduct",
                          lambda: dims.load_dim_product(s["prior_dim_product"], staged))


def load_dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert cleaned staged customers into the prior customer dimension."""
    s = sources(spark, sf_dir)
    staged = extract.extract_customer(s["sales_customer"], s["person"])
    return _dimension_job(spark, "load_dim_customer", "dimcustomer",
                          lambda: dims.load_dim_customer(s["prior_dim_customer"], staged))


def load_dim_customer_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer upsert with NULL-keeping staging and strict full names."""
    s = sources(spark, sf_dir)
    staged = extract.extract_customer_nullable(s["sales_customer"], s["person"])
    return _dimension_job(spark, "load_dim_customer_strict", "dimcustomer",
                          lambda: dims.load_dim_customer_strict(s["prior_dim_customer"], staged))


def load_dim_territory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert staged territories into the prior territory dimension."""
    s = sources(spark, sf_dir)
    staged = extract.extract_territory(s["sales_territory"])
    return _dimension_job(spark, "load_dim_territory", "dimsalesterritory",
                          lambda: dims.load_dim_territory(s["prior_dim_territory"], staged))


def load_dim_territory_nullable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Territory upsert in which staged NULLs overwrite."""
    s = sources(spark, sf_dir)
    staged = extract.extract_territory_nullable(s["sales_territory"])
    return _dimension_job(spark, "load_dim_territory_nullable", "dimsalesterritory",
                          lambda: dims.load_dim_territory(s["prior_dim_territory"], staged))


def load_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add unseen order dates to the prior date dimension."""
    s = sources(spark, sf_dir)
    staged = extract.extract_date(s["order_header"])
    return _dimension_job(spark, "load_dim_date", "dimdate",
                          lambda: dims.load_dim_date(s["prior_dim_date"], staged))


# -- fact loads against the prior dimensions --------------------------------------------
def _fact_job(spark, sf_dir, label, build) -> DataFrame:
    s = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, label)
    wh.write("sales_raw", extract.extract_sales(s["order_header"], s["order_detail"]))
    prior = {name: conform(df, WAREHOUSE[name]) for name, df in prior_state(s).items()}
    resolved = Dimensions(**prior, rows=count_rows(prior))
    wh.write("factsales", build(wh.read("sales_raw"), resolved))
    return wh.read("factsales")


def load_fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the nine-column fact against the prior dimensions."""
    return _fact_job(spark, sf_dir, "load_fact_sales", build_fact)


def load_fact_sales_lean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the seven-column fact against the prior dimensions."""
    return _fact_job(spark, sf_dir, "load_fact_sales_lean", build_fact_lean)


# -- whole loads -------------------------------------------------------------------
def star_load_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load into an empty warehouse."""
    return run_star_load(sources(spark, sf_dir), fresh_warehouse(spark, "star_load_first")).fact


def star_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load over the prior warehouse state, run anew on every call."""
    return _reload(spark, sf_dir).fact


def star_load_script(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load without the date extract and date load."""
    src = sources(spark, sf_dir)
    return run_star_load(src, fresh_warehouse(spark, "star_load_script"),
                         prior=prior_state(src), options=SCRIPT).fact


def star_load_lean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second variant over the prior warehouse state and a given date dimension."""
    src = sources(spark, sf_dir)
    return run_star_load(src, fresh_warehouse(spark, "star_load_lean"),
                         prior=prior_state(src), options=LEAN).fact


def star_load_lean_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second variant into a warehouse holding only the date dimension."""
    src = sources(spark, sf_dir)
    return run_star_load(src, fresh_warehouse(spark, "star_load_lean_first"),
                         prior=prior_state(src, ["prior_dim_date"]), options=LEAN).fact


def star_load_restart(spark: SparkSession, sf_dir: str, stop_after: str = "dimcustomer") -> DataFrame:
    """A reload stopped after ``stop_after``, then started again from the beginning."""
    src = sources(spark, sf_dir)
    wh = fresh_warehouse(spark, "star_load_restart")
    prior = prior_state(src)
    try:
        run_star_load(src, wh, prior=prior, stop_after=stop_after)
    except LoadStopped:
        pass
    return run_star_load(src, wh, prior=prior).fact


def star_load_from_database(spark: SparkSession, conn: JdbcConnection, prior: Mapping[str, DataFrame],
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Full load that reads every source table over ``conn``; ``prior`` holds the ``prior_dim`` tables."""
    wh = warehouse or fresh_warehouse(spark, "star_load_from_database")
    return run_star_load(JdbcSources(spark, conn), wh, prior=prior_state(prior)).fact


PRODUCT_HISTORY_TABLE = "dimproduct_history"


def product_dimension_history(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None,
                              load_time: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Load the product dimension with history, over the warehouse's own one where it has one."""
    s = sources(spark, sf_dir)
    wh = warehouse or fresh_warehouse(spark, "product_dimension_history")
    prior = wh.read(PRODUCT_HISTORY_TABLE) if wh.exists(PRODUCT_HISTORY_TABLE) else s["prior_dim_product"]
    wh.write(PRODUCT_HISTORY_TABLE, history.product_history(
        prior, s["product"].withColumnRenamed("name", "productname"), load_time))
    return wh.read(PRODUCT_HISTORY_TABLE)


def star_load_history(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Full load whose sales lines carry the product name, number and list price valid when ordered.

    The product dimension keeps a row per version; the warehouse's own one is carried on where it has one.
    """
    s = sources(spark, sf_dir)
    wh = warehouse or fresh_warehouse(spark, "star_load_history")
    prior = prior_state(s)
    loaded = run_star_load(s, wh, prior, DIMENSIONS_ONLY)
    known = wh.read(PRODUCT_HISTORY_TABLE) if wh.exists(PRODUCT_HISTORY_TABLE) else s["prior_dim_product"]
    wh.write(PRODUCT_HISTORY_TABLE, history.product_history(
        known, s["product"].withColumnRenamed("name", "productname"), "modifieddate"))
    wh.write("sales_raw", extract.extract_sales(s["order_header"], s["order_detail"]))
    wh.write("factsales_history", history.load_fact_with_history(
        wh.read("sales_raw"), loaded.dimensions(prior), wh.read(PRODUCT_HISTORY_TABLE)))
    return wh.read("factsales_history")


def late_member_fact_load(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load sales lines against the prior dimensions, then those that waited for a new member.

    The first load keeps each line with an unknown member waiting. Once the dimensions are
    upserted, the lines whose members have arrived follow, marked ``was_waiting``.
    """
    s = sources(spark, sf_dir)
    wh = warehouse or fresh_warehouse(spark, "late_member_fact_load")
    prior = {name: conform(df, WAREHOUSE[name]) for name, df in prior_state(s).items()}
    wh.write("sales_raw", extract.extract_sales(s["order_header"], s["order_detail"]))
    waiting.load_lines(wh, wh.read("sales_raw"), Dimensions(**prior, rows=count_rows(prior)), "first")
    waiting.load_waiting(wh, run_star_load(s, wh, prior_state(s), DIMENSIONS_ONLY).dimensions(prior))
    return waiting.loaded_fact(wh)


# -- reports over the reloaded star ------------------------------------------------------
def sales_by_month_territory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, quantity and revenue per month and order territory."""
    t = _star_tables(spark, sf_dir)
    return reports.sales_by_month_territory(t["factsales"], t["dimdate"], t["dimsalesterritory"])


def top_products_by_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each year."""
    t = _star_tables(spark, sf_dir)
    return reports.top_products_by_revenue(
        t["factsales"], t["dimdate"], t["dimproduct"],
        dimproduct_rows=reloaded_star(spark, sf_dir).rows.get("dimproduct"))


def distinct_customers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct customers per order territory and year."""
    t = _star_tables(spark, sf_dir)
    return reports.distinct_customers_approx(t["factsales"], t["dimdate"], t["dimsalesterritory"])


def linetotal_quantiles_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line totals per category."""
    t = _star_tables(spark, sf_dir)
    return reports.linetotal_quantiles_by_category(t["factsales"], t["dimproduct"], t["product_raw"])


def category_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue by category and subcategory with subtotals and a grand total."""
    t = _star_tables(spark, sf_dir)
    return reports.category_sales_rollup(t["factsales"], t["dimproduct"], t["product_raw"])


def customer_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, lines, revenue and first and last order dates per customer."""
    t = _star_tables(spark, sf_dir)
    return reports.customer_sales_summary(
        t["factsales"], t["dimcustomer"], t["dimdate"],
        dimcustomer_rows=reloaded_star(spark, sf_dir).rows.get("dimcustomer"))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, and what they spend."""
    t = _star_tables(spark, sf_dir)
    return reports.customer_cohort_retention(t["factsales"], t["dimdate"])


def running_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running quantity and revenue after every sales line, in date order."""
    fact = _star_tables(spark, sf_dir)["factsales"].select("datekey", "salesorderid", "salesorderdetailid", "orderqty", "linetotal")
    return (running_totals(fact, ["datekey", "salesorderid", "salesorderdetailid"],
                           {"running_qty": "orderqty", "running_revenue": "linetotal"}, "line_number")
            .select(F.col("line_number").cast("long"), *fact.columns, F.col("running_qty").cast("long"),
                    F.col("running_revenue").cast(AMOUNT)))


def active_customers_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About how many different customers bought in the 7, 30 and 365 days up to each sales date."""
    t = _star_tables(spark, sf_dir)
    wh = reloaded_star(spark, sf_dir).warehouse
    active_customers.renew_summaries(wh, t["factsales"], t["dimdate"])
    return active_customers.rolling_customers(wh)


def customer_account_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer accounts grouped by shared persons and stores, with what each group buys."""
    t = _star_tables(spark, sf_dir)
    return account_group_sales(sources(spark, sf_dir)["sales_customer"], t["factsales"], t["dimcustomer"])


def product_stock_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much stock of each product covers the demand of the next three months, nine times out of ten."""
    t = _star_tables(spark, sf_dir)
    return stock_levels.product_stock_levels(
        t["factsales"].join(t["dimdate"], "datekey").join(t["dimproduct"], "productkey").select("productid", "full_date", "orderqty"))


def products_bought_together(spark: SparkSession, sf_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products that meet in orders, for bundles and recommendations."""
    return baskets.products_bought_together(sources(spark, sf_dir)["order_detail"], min_orders)


def frequent_products_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products on at least 1% of all order lines, with their line counts."""
    detail = sources(spark, sf_dir)["order_detail"]
    return heavy_hitters(detail.select("productid"), "productid", FREQUENT_PRODUCT_SHARE)


# -- checks --------------------------------------------------------------------------
def upsert_change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members each dimension upsert inserts, changes, keeps and retains."""
    src = sources(spark, sf_dir)
    return checks.upsert_change_summary(prior_state(src), staged_extracts(src, FULL))


def staged_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys held by more than one row of a staging batch."""
    return checks.staged_key_conflicts(staged_extracts(sources(spark, sf_dir), FULL))


def dimension_integrity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated keys or ids per dimension and fact keys that resolve to nothing."""
    t = _star_tables(spark, sf_dir)
    return checks.dimension_integrity(t, t["factsales"], reloaded_star(spark, sf_dir).rows)


def fact_load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged versus loaded lines, quantities and line totals."""
    t = _star_tables(spark, sf_dir)
    return checks.fact_load_reconciliation(t["sales_raw"], t["factsales"])


def fact_dropped_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every staged line the reload leaves out of the fact, with the reason."""
    t = _star_tables(spark, sf_dir)
    return checks.fact_drop_reasons(t["sales_raw"], t, reloaded_star(spark, sf_dir).rows)


def duplicate_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persons recorded twice under the same or a slightly misspelt name."""
    return find_duplicate_persons(sources(spark, sf_dir)["person"])


def orphan_reference_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL and dangling ids per reference between source tables."""
    src = sources(spark, sf_dir)
    parents = {parent for _, _, parent, _ in checks.SOURCE_REFERENCES}
    return checks.orphan_reference_report(src, count_rows({p: src[p] for p in parents}))


# -- order cleanup and incremental extract ---------------------------------------------------
def order_header_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current row per order: the highest revision."""
    return latest_per_key(sources(spark, sf_dir)["order_header"], "salesorderid", "revisionnumber")


def order_lines_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per order line id."""
    return one_row_per_key(sources(spark, sf_dir)["order_detail"], "salesorderdetailid")


def incremental_sales_extract(spark: SparkSession, sf_dir: str,
                              warehouse: Warehouse | None = None,
                              since: dt.datetime | None = None) -> DataFrame:
    """Stage lines changed after ``since``, else after the stored high-water mark, else after the
    default, and store the new mark: the greatest ``modifieddate`` of the sources.

    The mark is read first and rows beyond it wait for the next run, so none that arrives
    meanwhile is skipped. The stored mark never moves back.
    """
    s = sources(spark, sf_dir)
    wh = warehouse or fresh_warehouse(spark, "incremental_sales_extract")
    stored = incremental.stored_mark(wh)
    since = since or stored or incremental.DEFAULT_SINCE
    header, detail = s["order_header"], s["order_detail"]
    latest = incremental.high_water_mark(header, detail).first()["high_water_mark"]
    mark = max(x for x in (latest, stored, since) if x is not None)
    wh.write("sales_raw_incremental", incremental.changed_sales(header, detail, since, until=mark))
    incremental.store_mark(wh, mark)
    return wh.read("sales_raw_incremental")


def incremental_fact_merge(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None,
                           since: dt.datetime = incremental.DEFAULT_SINCE,
                           rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Merge the orders changed after ``since`` into the fact and return the whole of it.

    A warehouse without a fact first gets one of the rows up to ``since``.
    """
    src = sources(spark, sf_dir)
    wh = warehouse or fresh_warehouse(spark, "incremental_fact_merge")
    fact = incremental.parted_fact(wh, rows_per_part)
    if not fact.exists():
        incremental.merge_sales(src, wh, prior_state(src), until=since, rows_per_part=rows_per_part)
    incremental.merge_sales(src, wh, prior_state(src), since=since, rows_per_part=rows_per_part)
    return fact.read()


# -- database publishing ----------------------------------------------------------------
JDBC_URL_SETTING = "spark.starforge.jdbc.url"
PUBLISHED_TABLES = ["dimproduct", "dimcustomer", "dimsalesterritory", "dimdate", "factsales"]


def jdbc_connection(spark: SparkSession, label: str) -> JdbcConnection:
    """The database named by the session setting ``spark.starforge.jdbc.url``.

    Without that setting, an in-memory Derby database inside the Spark JVM is used,
    which only a local session (driver and executors in one process) can reach.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if not url:
        return JdbcConnection(f"jdbc:derby:memory:{label}_{uuid.uuid4().hex[:12]};create=true", max_precision=31)
    return JdbcConnection(url)


def warehouse_jdbc_publish(spark: SparkSession, sf_dir: str,
                           conn: JdbcConnection | None = None) -> DataFrame:
    """Publish the reloaded warehouse to database tables (emptied first, batched inserts)
    and return the fact as read back from the database."""
    conn = conn or jdbc_connection(spark, "warehouse")
    t = _star_tables(spark, sf_dir)
    publish_tables({n: t[n] for n in PUBLISHED_TABLES}, conn, PUBLISHED_TABLES)
    return jdbc_table_scan(spark, conn, "factsales", WAREHOUSE["factsales"],
                           partition_column="salesorderdetailid")


def fact_drop_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per drop reason, the lines, quantity and line total the reload leaves out of the fact."""
    t = _star_tables(spark, sf_dir)
    drops = checks.fact_drop_reasons(t["sales_raw"], t, reloaded_star(spark, sf_dir).rows,
                                     keep_measures=True)
    return checks.fact_drop_summary(drops)


def customer_territory_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reloaded fact lines whose order territory differs from the customer's territory."""
    t = _star_tables(spark, sf_dir)
    return reports.customer_territory_mismatch(
        t["factsales"], t["dimcustomer"], t["dimsalesterritory"],
        dimcustomer_rows=reloaded_star(spark, sf_dir).rows.get("dimcustomer"))


def late_line_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order month, the staged lines that arrived late and what they add."""
    s = sources(spark, sf_dir)
    h = s["order_header"].select("salesorderid", "orderdate")
    d = s["order_detail"].select("salesorderid", "linetotal", "modifieddate")
    return checks.late_line_arrivals(h.join(d, "salesorderid"))


def product_overwrites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products whose name, number or list price the reload overwrites, before and after."""
    s = sources(spark, sf_dir)
    staged = extract.extract_product(s["product"], s["product_subcategory"], s["product_category"])
    return checks.product_overwrites(s["prior_dim_product"], staged)
