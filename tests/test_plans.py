"""Physical plans keep the properties the loads rely on at scale."""

from __future__ import annotations

import pytest

from starforge.jobs import sources
from starforge.plans import extract
from starforge.plans.facts import Dimensions, load_fact_sales
from starforge.plans.loads import count_rows, prior_state
from starforge.schemas import WAREHOUSE, conform


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def prior(spark, sf0001):
    src = sources(spark, sf0001)
    return src, {n: conform(df, WAREHOUSE[n]) for n, df in prior_state(src).items()}


def test_fact_build_broadcasts_small_dimensions(prior):
    src, dims = prior
    staged = extract.extract_sales(src["order_header"], src["order_detail"])
    plan = plan_text(load_fact_sales(staged, Dimensions(**dims, rows=count_rows(dims))))
    assert plan.count("BroadcastHashJoin") >= 4
    # The only possible shuffle join is the header-line join of the staging step.
    assert plan.count("SortMergeJoin") <= 1


def test_fact_build_shuffles_when_dimensions_are_large(spark, prior):
    src, dims = prior
    staged = extract.extract_sales(src["order_header"], src["order_detail"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(load_fact_sales(staged, Dimensions(**dims, rows=count_rows(dims)),
                                         broadcast_max_bytes=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    # Hot ids (the reseller customer, the best-selling product) are salted: the fact rows
    # get a salt from a hash of their columns and the dimension rows are repeated per salt.
    assert "xxhash64" in plan and "Generate" in plan and "Union" not in plan


def test_extract_prunes_columns_and_pushes_filters(prior):
    src, _ = prior
    plan = plan_text(extract.extract_customer(src["sales_customer"], src["person"]))
    assert "ReadSchema: struct<customerid:bigint,personid:bigint,territoryid:int>" in plan
    assert "PushedFilters: [IsNotNull(personid)]" in plan
