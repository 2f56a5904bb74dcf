"""Data checks around a load: broken references in the sources, repeated staged keys,
upsert change counts, dimension integrity, and reconciliation of staged lines with the
fact, including the reason each dropped line was dropped.

Every check is one lazy DataFrame (a union of small aggregates), so a check reads each
table once in a distributed scan and only its handful of result rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.relational import (
    BROADCAST_MAX_BYTES,
    SALT_BUCKETS,
    salted_join,
    estimated_bytes,
    hot_ids,
    hot_ids_by_column,
)
from starforge.operators.scd import classify_upsert, duplicate_keys
from starforge.plans.dimensions import customer_source, date_source, territory_source
from starforge.schemas import AMOUNT

# References between source tables: (child table, child column, parent table, parent column).
SOURCE_REFERENCES = [
    ("product", "productsubcategoryid", "product_subcategory", "productsubcategoryid"),
    ("product_subcategory", "productcategoryid", "product_category", "productcategoryid"),
    ("sales_customer", "personid", "person", "businessentityid"),
    ("sales_customer", "territoryid", "sales_territory", "territoryid"),
    ("order_header", "customerid", "sales_customer", "customerid"),
    ("order_header", "territoryid", "sales_territory", "territoryid"),
    ("order_detail", "salesorderid", "order_header", "salesorderid"),
    ("order_detail", "productid", "product", "productid"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_membership(df: DataFrame, col: str, ids: DataFrame, flag: str,
                    ids_rows: int | None = None, hot: list | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``col`` is among ``ids`` (NULL is never a member).

    ``ids`` is reduced to distinct values first, so the left join never multiplies rows.
    With ``ids_rows`` known, the ids are broadcast when small; when they are not, the
    ids of ``col`` that cover at least 1% of the rows are salted over several tasks.
    Without it, Spark's adaptive execution picks the join and splits skewed partitions.
    ``hot`` gives those frequent ids when they are already known.
    """
    distinct = ids.select(F.col(ids.columns[0]).alias("_lk_id")).distinct().withColumn(
        "_m_hit", F.lit(True))
    tagged = df.withColumn("_lk_fact_id", F.col(col))
    cond = F.col("_lk_fact_id") == F.col("_lk_id")
    if ids_rows is not None and estimated_bytes(distinct, ids_rows) <= BROADCAST_MAX_BYTES:
        joined = tagged.join(F.broadcast(distinct), cond, "left")
    elif ids_rows is not None and not df.isStreaming:
        hot = hot_ids(tagged, "_lk_fact_id") if hot is None else hot
        joined = (salted_join(tagged, distinct, hot, SALT_BUCKETS, how="left") if hot
                  else tagged.join(distinct, cond, "left"))
    else:
        joined = tagged.join(distinct, cond, "left")
    return (joined.withColumn(flag, F.coalesce("_m_hit", F.lit(False)))
            .drop("_lk_fact_id", "_lk_id", "_m_hit"))


def orphan_reference_report(sources: Mapping[str, DataFrame],
                            parent_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Per reference: child rows, rows whose id is NULL, rows whose id matches no parent.

    ``parent_rows`` (rows per parent table) lets small parents be broadcast.
    """
    parent_rows = parent_rows or {}
    frames = []
    for child, ccol, parent, pcol in SOURCE_REFERENCES:
        # Counted per id first, so the join sees each id once, however many rows it has.
        counted = sources[child].groupBy(ccol).agg(F.count(F.lit(1)).alias("n"))
        rows = with_membership(counted, ccol, sources[parent].select(pcol), "_found",
                               parent_rows.get(parent), hot=[])
        frames.append(rows.agg(
            F.lit(f"{child}.{ccol}>{parent}.{pcol}").alias("relation"),
            *[F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long").alias(name) for which, name in (
                (F.lit(True), "child_rows"), (F.col(ccol).isNull(), "null_refs"),
                (F.col(ccol).isNotNull() & ~F.col("_found"), "unmatched_refs"))]))
    return _union_all(frames)


def staged_key_conflicts(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Keys held by more than one row of a staging batch, with how many rows hold them."""
    keyed = [
        ("product_raw", staged["product_raw"].select(F.col("productid").alias("k"))),
        ("customer_raw", customer_source(staged["customer_raw"]).select(F.col("customerid").alias("k"))),
        ("territory_raw", staged["territory_raw"].select(F.col("territoryid").alias("k"))),
        ("sales_raw", staged["sales_raw"].select(F.col("salesorderdetailid").alias("k"))),
        ("date_raw", staged["date_raw"].select(
            F.date_format("full_date", "yyyy-MM-dd").alias("k"))),
    ]
    frames = [duplicate_keys(df, ["k"]).select(
        F.lit(name).alias("staging_table"), F.col("k").cast("string").alias("key_value"),
        F.col("occurrences").cast("long").alias("occurrences")) for name, df in keyed]
    return _union_all(frames)


def _change_counts(label: str, classified: DataFrame) -> DataFrame:
    counts = [F.count_if(F.col("change") == c).cast("long").alias(c)
              for c in ("inserted", "changed", "unchanged", "retained")]
    return classified.agg(F.lit(label).alias("dimension"), *counts)


def upsert_change_summary(prior: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Members each dimension upsert inserts, changes, leaves unchanged and retains.

    ``prior`` holds the dimensions before the load, ``staged`` the staging batches.
    """
    product = classify_upsert(
        prior["dimproduct"], staged["product_raw"], ["productid"],
        ["productname", "productnumber", "listprice"])
    customer = classify_upsert(
        prior["dimcustomer"].withColumn("customerid", F.col("customerid").cast("int")),
        customer_source(staged["customer_raw"]), ["customerid"], ["fullname", "territoryid"])
    territory = classify_upsert(
        prior["dimsalesterritory"], territory_source(staged["territory_raw"]), ["territoryid"],
        ["territoryname", "countryregioncode"])
    dates = classify_upsert(prior["dimdate"], date_source(staged["date_raw"]), ["datekey"], [])
    return _union_all([_change_counts("product", product), _change_counts("customer", customer),
                       _change_counts("territory", territory), _change_counts("date", dates)])


# (dimension, surrogate key, natural id) checked by dimension_integrity.
DIMENSION_KEYS = [
    ("dimproduct", "productkey", "productid"),
    ("dimcustomer", "customerkey", "customerid"),
    ("dimsalesterritory", "territorykey", "territoryid"),
    ("dimdate", "datekey", "full_date"),
]


def _metric(df: DataFrame, dimension: str, metric: str) -> DataFrame:
    """A one-row count of ``df`` as (dimension, metric, value)."""
    return df.agg(F.lit(dimension).alias("dimension"), F.lit(metric).alias("metric"),
                  F.count(F.lit(1)).cast("long").alias("value"))


def dimension_integrity(dims: Mapping[str, DataFrame], fact: DataFrame,
                        rows: Mapping[str, int] | None = None) -> DataFrame:
    """Per dimension: rows, repeated keys, repeated ids, and fact rows whose key is missing.

    ``rows`` (rows per dimension) lets small dimensions be broadcast in the key check.
    """
    rows = rows or {}
    parts = []
    for name, key, ident in DIMENSION_KEYS:
        dim = dims[name]
        parts.append(_metric(dim, name, "row_count"))
        parts.append(_metric(duplicate_keys(dim.select(key), [key]), name, "duplicate_keys"))
        parts.append(_metric(duplicate_keys(dim.select(ident), [ident]), name, "duplicate_ids"))
        counted = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = with_membership(counted, key, dim.select(key), "_found", rows.get(name), hot=[])
        parts.append(missing.agg(
            F.lit(name).alias("dimension"), F.lit("unresolved_fact_rows").alias("metric"),
            F.coalesce(F.sum(F.when(~F.col("_found"), F.col("n"))), F.lit(0)).cast("long").alias("value")))
    metrics = ["row_count", "duplicate_keys", "duplicate_ids", "unresolved_fact_rows"]
    return _union_all(parts).groupBy("dimension").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("value"))).cast("long").alias(m)
          for m in metrics])


def fact_load_reconciliation(sales_raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged versus loaded line counts, quantities and line totals, and their difference."""
    sides = (sales_raw.select(F.lit(True).alias("_staged"), "orderqty", "linetotal")
             .unionByName(fact.select(F.lit(False).alias("_staged"), "orderqty", "linetotal")))

    def total(col, staged: bool, dtype):
        return F.coalesce(F.sum(F.when(F.col("_staged") == staged, F.col(col))),
                          F.lit(0)).cast(dtype)

    agg = sides.agg(
        F.count_if(F.col("_staged")).cast("long").alias("staged_lines"),
        F.count_if(~F.col("_staged")).cast("long").alias("loaded_lines"),
        total("orderqty", True, "long").alias("staged_orderqty"),
        total("orderqty", False, "long").alias("loaded_orderqty"),
        total("linetotal", True, AMOUNT).alias("staged_linetotal"),
        total("linetotal", False, AMOUNT).alias("loaded_linetotal"))
    return agg.select(
        "staged_lines", "loaded_lines",
        (F.col("staged_lines") - F.col("loaded_lines")).alias("dropped_lines"),
        "staged_orderqty", "loaded_orderqty", "staged_linetotal", "loaded_linetotal")


def with_drop_reason(lines: DataFrame, dims: Mapping[str, DataFrame],
                     rows: Mapping[str, int] | None = None) -> DataFrame:
    """Staged lines with the first ``reason`` for which the fact load leaves each out, else NULL.

    Reasons, in order: no_order_date, unknown_date (the date dimension lacks the day),
    unknown_product, unknown_customer, unknown_territory.
    """
    rows, columns = rows or {}, lines.columns
    lines = lines.withColumn("_day", F.col("orderdate").cast("date"))
    checks = [("_day", "dimdate", "full_date", "_has_date"),
              ("productid", "dimproduct", "productid", "_has_product"),
              ("customerid", "dimcustomer", "customerid", "_has_customer"),
              ("territoryid", "dimsalesterritory", "territoryid", "_has_territory")]
    # The frequent ids of every check that cannot broadcast are found in one job.
    shuffled = [col for col, dim, dim_col, _ in checks if rows.get(dim) is not None
                and estimated_bytes(dims[dim].select(dim_col), rows[dim]) > BROADCAST_MAX_BYTES]
    hot = hot_ids_by_column(lines, shuffled) if shuffled else {}
    for col, dim, dim_col, flag in checks:
        lines = with_membership(lines, col, dims[dim].select(dim_col), flag, rows.get(dim),
                                hot.get(col))
    reason = (F.when(F.col("orderdate").isNull(), "no_order_date")
              .when(~F.col("_has_date"), "unknown_date")
              .when(~F.col("_has_product"), "unknown_product")
              .when(~F.col("_has_customer"), "unknown_customer")
              .when(~F.col("_has_territory"), "unknown_territory"))
    return lines.select(*columns, reason.alias("reason"))


def fact_drop_reasons(sales_raw: DataFrame, dims: Mapping[str, DataFrame],
                      rows: Mapping[str, int] | None = None,
                      keep_measures: bool = False) -> DataFrame:
    """Every staged line the fact load leaves out, with the reason that ``with_drop_reason`` gives."""
    measures = ["orderqty", "linetotal"] if keep_measures else []
    lines = sales_raw.select("salesorderid", "salesorderdetailid", "orderdate", "productid",
                             "customerid", "territoryid", *measures)
    return (with_drop_reason(lines, dims, rows).where(F.col("reason").isNotNull())
            .select("salesorderid", "salesorderdetailid", "productid", "customerid",
                    "territoryid", "reason", *measures))


def fact_drop_summary(drops: DataFrame) -> DataFrame:
    """Dropped staged lines per reason: line count, quantity and line total.

    ``drops`` is the output of ``fact_drop_reasons`` with ``keep_measures=True``.
    """
    return drops.groupBy("reason").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(F.sum("orderqty"), F.lit(0)).cast("long").alias("total_orderqty"),
        F.coalesce(F.sum("linetotal"), F.lit(0)).cast(AMOUNT).alias("total_linetotal"))


# A line whose row changed this many days or more after its order date arrived late.
LATE_AFTER_DAYS = 20


def late_line_arrivals(sales_lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order month: staged lines, those that arrived late, their line total and the
    longest delay in days.

    ``sales_lines`` holds header-line pairs with the order date and the line's
    ``modifieddate``. Late lines change totals of months that may already be reported.
    """
    lines = (sales_lines.where(F.col("orderdate").isNotNull())
             .withColumn("_delay", F.datediff(F.col("modifieddate").cast("date"),
                                              F.col("orderdate").cast("date")))
             .withColumn("_late", F.col("_delay") >= F.lit(late_after_days)))
    return lines.groupBy(
        F.year("orderdate").cast("int").alias("calendar_year"),
        F.month("orderdate").cast("int").alias("month_number_of_year")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("_late")).cast("long").alias("late_lines"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("linetotal"))), F.lit(0)).cast(AMOUNT)
         .alias("late_linetotal"),
        F.max(F.when(F.col("_late"), F.col("_delay"))).cast("int").alias("max_delay_days"))


def product_overwrites(prior: DataFrame, product_raw: DataFrame) -> DataFrame:
    """Products whose name, number or list price the next Type 1 upsert overwrites, with
    the value before and after. A Type 1 dimension keeps no history, so this is the record
    of what a load replaces. NULL equals NULL; text is compared exactly."""
    t = prior.select("productid", "productkey", F.col("productname").alias("old_productname"),
                     F.col("productnumber").alias("old_productnumber"),
                     F.col("listprice").alias("old_listprice"))
    s = product_raw.select("productid", F.col("productname").alias("new_productname"),
                           F.col("productnumber").alias("new_productnumber"),
                           F.col("listprice").alias("new_listprice"))
    same = (F.col("old_productname").eqNullSafe(F.col("new_productname"))
            & F.col("old_productnumber").eqNullSafe(F.col("new_productnumber"))
            & F.col("old_listprice").eqNullSafe(F.col("new_listprice")))
    return (t.join(s, "productid").where(~same)
            .select("productid", "productkey", "old_productname", "new_productname",
                    "old_productnumber", "new_productnumber", "old_listprice", "new_listprice"))
