"""All-or-nothing table writes, restarted loads and repeated loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.jobs import sources
from starforge.plans.loads import (
    FACT_STEP,
    LoadStopped,
    prior_state,
    run_star_load,
    write_staging,
)
from starforge.sources import Warehouse


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_write_keeps_previous_version(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("fact", spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"))
    bad = spark.range(100).select(
        F.col("id"),
        F.when(F.col("id") == 77, F.raise_error(F.lit("write stopped part-way")))
         .otherwise(F.lit("x")).alias("v"))
    with pytest.raises(Exception, match="part-way"):
        wh.write("fact", bad)
    assert as_set(wh.read("fact")) == [(1, "a"), (2, "b")]
    assert wh.current_version("fact") == 1
    wh.write("fact", spark.createDataFrame([(3, "c")], "id long, v string"))
    assert as_set(wh.read("fact")) == [(3, "c")]
    assert wh.current_version("fact") == 3


def test_missing_table_reads_empty_with_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert not wh.exists("nothing")
    assert wh.read("nothing", spark.range(1).schema).count() == 0


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001, tmp_path_factory):
    src = sources(spark, sf0001)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("uninterrupted")))
    run_star_load(src, wh, prior=prior_state(src))
    return wh


@pytest.mark.parametrize("step", ["customer_raw", "date_raw", "dimproduct", "dimcustomer", "dimdate"])
def test_restart_after_any_step_matches_one_run(spark, sf0001, scratch, uninterrupted, step):
    src = sources(spark, sf0001)
    wh = Warehouse(spark, scratch)
    with pytest.raises(LoadStopped):
        run_star_load(src, wh, prior=prior_state(src), stop_after=step)
    assert not wh.exists(FACT_STEP)
    run_star_load(src, wh, prior=prior_state(src))
    assert as_set(wh.read(FACT_STEP)) == as_set(uninterrupted.read(FACT_STEP))
    for dim in ("dimproduct", "dimcustomer", "dimsalesterritory", "dimdate"):
        assert as_set(wh.read(dim)) == as_set(uninterrupted.read(dim))


def test_fact_stopped_part_way_is_never_visible(spark, sf0001, scratch, uninterrupted):
    src = sources(spark, sf0001)
    wh = Warehouse(spark, scratch)
    run_star_load(src, wh, prior=prior_state(src))
    before = as_set(wh.read(FACT_STEP))
    failing = wh.read(FACT_STEP).withColumn(
        "orderqty", F.when(F.col("salesorderdetailid") % 50 == 7,
                           F.raise_error(F.lit("stopped"))).otherwise(F.col("orderqty")))
    with pytest.raises(Exception, match="stopped"):
        wh.write(FACT_STEP, failing)
    assert as_set(wh.read(FACT_STEP)) == before
    run_star_load(src, wh, prior=prior_state(src))
    assert as_set(wh.read(FACT_STEP)) == as_set(uninterrupted.read(FACT_STEP))


def test_second_load_changes_nothing(spark, sf0001, scratch, uninterrupted):
    src = sources(spark, sf0001)
    wh = Warehouse(spark, scratch)
    run_star_load(src, wh, prior=prior_state(src))
    run_star_load(src, wh, prior=prior_state(src))
    for table in ("dimproduct", "dimcustomer", "dimsalesterritory", "dimdate", FACT_STEP):
        assert as_set(wh.read(table)) == as_set(uninterrupted.read(table))


def test_dimensions_never_shrink_and_keys_stay(spark, sf0001, uninterrupted):
    src = sources(spark, sf0001)
    for dim, prior, key, ident in [("dimproduct", "prior_dim_product", "productkey", "productid"),
                                   ("dimcustomer", "prior_dim_customer", "customerkey", "customerid")]:
        after = {r[ident]: r[key] for r in uninterrupted.read(dim).collect()}
        before = {r[ident]: r[key] for r in src[prior].collect()}
        assert all(after[i] == k for i, k in before.items())
        assert len(set(after.values())) == len(after)


def test_repeated_staged_customer_fails_before_fact(spark, sf0001, scratch):
    src = dict(sources(spark, sf0001))
    # Two made-up staged customers whose ids are both missing, so both clean to 0.
    extra = spark.createDataFrame([(None, 1, None, 1, "AW-X", None), (None, 1, None, 1, "AW-Y", None)],
                                  src["sales_customer"].schema)
    src["sales_customer"] = src["sales_customer"].unionByName(extra)
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception, match="duplicate key"):
        run_star_load(src, wh, prior=prior_state(src))
    assert not wh.exists(FACT_STEP)
    assert not wh.exists("dimcustomer")


def test_failed_extract_leaves_other_staging_tables_written(spark, sf0001, scratch):
    src = dict(sources(spark, sf0001))
    wh = Warehouse(spark, scratch)
    write_staging(src, wh)
    before = as_set(wh.read("territory_raw"))
    # Made-up failure: the territory source breaks while being read.
    src["sales_territory"] = src["sales_territory"].withColumn(
        "name", F.when(F.col("territoryid") > 0, F.raise_error(F.lit("source unreadable")))
        .otherwise(F.col("name")))
    with pytest.raises(Exception, match="source unreadable"):
        write_staging(src, wh)
    assert as_set(wh.read("territory_raw")) == before
    for name in ("product_raw", "customer_raw", "sales_raw", "date_raw"):
        assert wh.current_version(name) == 2
    assert wh.current_version("territory_raw") == 1


def test_load_wrappers_match_jobs(spark, sf0001, tmp_path):
    from compare import normalized, spark_rows

    from starforge import jobs
    from starforge.plans.loads import star_load, star_load_lean

    src = sources(spark, sf0001)
    script = star_load(src, Warehouse(spark, str(tmp_path / "a")), prior_state(src),
                       refresh_dates=False)
    assert normalized(spark_rows(script.fact)) == normalized(spark_rows(jobs.star_load_script(spark, sf0001)))
    prior = prior_state(src, ["prior_dim_product", "prior_dim_customer", "prior_dim_territory"])
    lean = star_load_lean(src, Warehouse(spark, str(tmp_path / "b")), prior, src["prior_dim_date"])
    assert normalized(spark_rows(lean.fact)) == normalized(spark_rows(jobs.star_load_lean(spark, sf0001)))


def test_version_without_commit_marker_is_ignored(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("t", spark.createDataFrame([(1,)], "id long"))
    # A writer that stopped after Spark's job but before marking the version committed.
    spark.createDataFrame([(2,)], "id long").write.parquet(wh.version_path("t", 2))
    assert as_set(wh.read("t")) == [(1,)]
    assert wh.write("t", spark.createDataFrame([(3,)], "id long")) == 3
    assert as_set(wh.read("t")) == [(3,)]


def test_earlier_committed_versions_stay_readable(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("t", spark.createDataFrame([(1,)], "id long"))
    wh.write("t", spark.createDataFrame([(2,)], "id long"))
    assert wh.committed_versions("t") == [1, 2]
    assert as_set(wh.read("t", version=1)) == [(1,)]
    with pytest.raises(FileNotFoundError):
        wh.read("t", version=5)


def test_empty_write_empties_the_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("sales_raw", spark.createDataFrame([(1,)], "id long"))
    wh.write("sales_raw", spark.createDataFrame([], "id long"))
    assert wh.read("sales_raw").count() == 0
    assert wh.read("sales_raw").columns == ["id"]
