"""Whole star loads: extracts, dimensions and fact as one Spark application.

A load has three kinds of steps:

1. extracts: source tables -> staging tables (each replaced whole)
2. dimensions: staging + current dimension -> next dimension (written in place)
3. fact: staged lines + written dimensions -> fact (replaced whole)

Every table write goes through ``Warehouse`` and is all-or-nothing, and every later
step reads the tables written before it rather than recomputing them, which cuts the
lineage at each table. A run stopped after any step can therefore simply be started
again: extracts are rebuilt, upserts are idempotent (a member inserted by the stopped
run is now a known member and keeps its key), and the fact becomes visible only when
it is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans import dimensions as dim_loads
from starforge.plans import extract
from starforge.plans.facts import Dimensions, load_fact_sales, load_fact_sales_lean
from starforge.schemas import PRIOR_TO_DIMENSION, STAGING, WAREHOUSE
from starforge.sources.warehouse import Warehouse


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a given step."""


@dataclass(frozen=True)
class LoadOptions:
    """How a load behaves. ``FULL`` is the default load; ``LEAN`` its second variant."""

    nullable_extracts: bool = False  # keep NULL names, territories and codes in staging
    strict_names: bool = False       # full name NULL when either part is NULL
    refresh_dates: bool = True       # extract order dates and insert unseen ones
    lean_fact: bool = False          # seven-column fact without order ids
    load_sales: bool = True          # stage the sales lines and rebuild the fact


FULL = LoadOptions()
SCRIPT = LoadOptions(refresh_dates=False)
DIMENSIONS_ONLY = LoadOptions(load_sales=False)
LEAN = LoadOptions(nullable_extracts=True, strict_names=True, refresh_dates=False, lean_fact=True)

EXTRACT_STEPS = ("product_raw", "customer_raw", "territory_raw", "sales_raw", "date_raw")
DIMENSION_STEPS = ("dimproduct", "dimcustomer", "dimsalesterritory", "dimdate")
FACT_STEP = "factsales"


@dataclass
class LoadResult:
    warehouse: Warehouse
    versions: dict[str, int] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.read(FACT_STEP)

    def dimensions(self, prior: Mapping[str, DataFrame] | None = None) -> Dimensions:
        """The dimensions as the load left them, to resolve further lines against."""
        return Dimensions(rows=self.rows, **{n: current_dimension(self.warehouse, n, prior) for n in DIMENSION_STEPS})


def staged_extracts(sources: Mapping[str, DataFrame], options: LoadOptions = FULL) -> dict[str, DataFrame]:
    """The staging tables of one load, as (lazy) DataFrames."""
    s = sources
    out = {
        "product_raw": extract.extract_product(s["product"], s["product_subcategory"],
                                               s["product_category"]),
        "customer_raw": (extract.extract_customer_nullable if options.nullable_extracts
                         else extract.extract_customer)(s["sales_customer"], s["person"]),
        "territory_raw": (extract.extract_territory_nullable if options.nullable_extracts
                          else extract.extract_territory)(s["sales_territory"]),
    }
    if options.load_sales:
        out["sales_raw"] = extract.extract_sales(s["order_header"], s["order_detail"])
    if options.refresh_dates:
        out["date_raw"] = extract.extract_date(s["order_header"])
    return out


def current_dimension(wh: Warehouse, name: str, prior: Mapping[str, DataFrame] | None) -> DataFrame:
    """The dimension as the warehouse holds it, else the given prior state, else empty."""
    if wh.exists(name):
        return wh.read(name, WAREHOUSE[name])
    if prior is not None and name in prior:
        return prior[name]
    return wh.spark.createDataFrame([], WAREHOUSE[name])


def count_rows(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job (a union of one-row counts)."""
    if not frames:
        return {}
    parts = [df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
             for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["table"]: r["rows"] for r in union.collect()}


def prior_state(sources: Mapping[str, DataFrame], names=tuple(PRIOR_TO_DIMENSION)) -> dict[str, DataFrame]:
    """Map ``prior_dim_*`` source tables onto the dimensions they describe."""
    return {PRIOR_TO_DIMENSION[n]: sources[n] for n in names}


class StepsFailed(RuntimeError):
    """Several independent steps of one phase failed; ``errors`` maps step to error."""

    def __init__(self, errors: dict[str, BaseException]):
        super().__init__("steps failed: " + ", ".join(f"{k}: {v}" for k, v in errors.items()))
        self.errors = errors


def _in_pool(name: str, step: Callable[[], object]) -> object:
    """Run ``step`` with its jobs in a scheduler pool of its own, so that under the FAIR
    scheduler concurrent steps share the cluster evenly."""
    from pyspark import SparkContext

    sc = SparkContext.getOrCreate()
    sc.setLocalProperty("spark.scheduler.pool", name)
    try:
        return step()
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def run_phase(steps: Mapping[str, Callable[[], object]], parallelism: int = 8,
              stop_after: str | None = None) -> dict[str, object]:
    """Run independent steps, each writing one table, as concurrent Spark jobs.

    Small steps then share the cluster with large ones instead of waiting in line. Every
    step is attempted; a failure leaves the other tables written and its own previous
    version current, and is raised once all steps have finished. With ``stop_after`` the
    steps run one by one in order and the phase raises ``LoadStopped`` after that step.
    """
    results: dict[str, object] = {}
    if stop_after is not None and stop_after in steps:
        for name, step in steps.items():
            results[name] = step()
            if name == stop_after:
                raise LoadStopped(f"load stopped after {name}")
        return results
    errors: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {pool.submit(_in_pool, name, step): name for name, step in steps.items()}
        for future in as_completed(futures):
            try:
                results[futures[future]] = future.result()
            except Exception as err:  # collected and raised below, after every step ran
                errors[futures[future]] = err
    if len(errors) == 1:
        raise next(iter(errors.values()))
    if errors:
        raise StepsFailed(errors)
    return results


def write_staging(sources: Mapping[str, DataFrame], wh: Warehouse, options: LoadOptions = FULL,
                  parallelism: int = 8, stop_after: str | None = None) -> dict[str, int]:
    """Replace every staging table of a load; returns the versions written."""
    extracts = staged_extracts(sources, options)
    return run_phase({name: (lambda n=name, df=df: wh.write(n, df)) for name, df in extracts.items()},
                     parallelism, stop_after)


def run_star_load(sources: Mapping[str, DataFrame], wh: Warehouse,
                  prior: Mapping[str, DataFrame] | None = None, options: LoadOptions = FULL,
                  stop_after: str | None = None, parallelism: int = 8) -> LoadResult:
    """Run one full load into ``wh``; returns the versions written and their row counts.

    ``prior`` gives the starting state of dimensions the warehouse does not hold yet
    (keys ``dimproduct``, ``dimcustomer``, ``dimsalesterritory``, ``dimdate``).

    Each dimension depends only on its own staging table, so every extract and the
    dimension load that follows it form an independent chain; the chains run as up to
    ``parallelism`` concurrent Spark jobs, and the small dimension loads overlap the large
    sales extract. The fact starts when all chains are done. ``stop_after`` names a step
    after which the load raises ``LoadStopped``; the steps then run phase by phase, in
    order, so that the stop falls exactly after that step.
    """
    result = LoadResult(wh)
    extracts = staged_extracts(sources, options)
    stats: dict[str, dict] = {name: {} for name in DIMENSION_STEPS}
    loaders = {
        "dimproduct": lambda cur, st: dim_loads.load_dim_product(
            cur, st, stats=stats["dimproduct"]),
        "dimcustomer": lambda cur, st: dim_loads.load_dim_customer(
            cur, st, strict=options.strict_names, stats=stats["dimcustomer"]),
        "dimsalesterritory": lambda cur, st: dim_loads.load_dim_territory(
            cur, st, stats=stats["dimsalesterritory"]),
    }
    if options.refresh_dates:
        loaders["dimdate"] = lambda cur, st: dim_loads.load_dim_date(cur, st)
    staging_of = {"dimproduct": "product_raw", "dimcustomer": "customer_raw",
                  "dimsalesterritory": "territory_raw", "dimdate": "date_raw"}

    def extract_step(name: str) -> int:
        return wh.write(name, extracts[name])

    def dimension_step(name: str) -> int:
        staged = wh.read(staging_of[name], STAGING[staging_of[name]])
        return wh.write(name, loaders[name](current_dimension(wh, name, prior), staged))

    if stop_after is not None:
        # 1. extracts, then 2. dimensions, each phase complete before the next
        result.versions.update(run_phase(
            {n: (lambda n=n: extract_step(n)) for n in extracts}, parallelism, stop_after))
        result.versions.update(run_phase(
            {n: (lambda n=n: dimension_step(n)) for n in loaders}, parallelism, stop_after))
    else:
        dimension_after = {staging: dim for dim, staging in staging_of.items() if dim in loaders}

        def chain(name: str) -> dict[str, int]:
            done = {name: extract_step(name)}
            if name in dimension_after:
                done[dimension_after[name]] = dimension_step(dimension_after[name])
            return done

        for versions in run_phase({n: (lambda n=n: chain(n)) for n in extracts},
                                  parallelism).values():
            result.versions.update(versions)

    # 3. fact, from the written dimensions (or the untouched date dimension); row counts
    # come from the upserts' own summaries where they ran
    dims = {name: current_dimension(wh, name, prior) for name in DIMENSION_STEPS}
    rows = {name: stats[name]["rows"] for name in DIMENSION_STEPS if stats[name].get("rows")}
    rows.update(count_rows({n: dims[n] for n in DIMENSION_STEPS if n not in rows}))
    result.rows.update(rows)
    if not options.load_sales:
        return result
    resolved = Dimensions(rows=rows, **dims)
    build = load_fact_sales_lean if options.lean_fact else load_fact_sales
    sales_raw = wh.read("sales_raw", STAGING["sales_raw"])
    result.versions[FACT_STEP] = wh.write(FACT_STEP, build(sales_raw, resolved))
    if stop_after == FACT_STEP:
        raise LoadStopped(f"load stopped after {FACT_STEP}")
    return result


def star_load(sources: Mapping[str, DataFrame], wh: Warehouse,
              prior: Mapping[str, DataFrame] | None = None, refresh_dates: bool = True,
              parallelism: int = 8) -> LoadResult:
    """The default load; ``refresh_dates=False`` skips the date extract and date load."""
    return run_star_load(sources, wh, prior, FULL if refresh_dates else SCRIPT,
                         parallelism=parallelism)


def star_load_lean(sources: Mapping[str, DataFrame], wh: Warehouse,
                   prior: Mapping[str, DataFrame] | None, dimdate: DataFrame,
                   parallelism: int = 8) -> LoadResult:
    """The second load variant against a date dimension the caller supplies."""
    start = dict(prior or {})
    start["dimdate"] = dimdate
    return run_star_load(sources, wh, start, LEAN, parallelism=parallelism)
