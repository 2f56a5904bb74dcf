"""Command line: run a load into a warehouse folder, or any named job.

    python -m starforge load --sources DIR --warehouse DIR [--variant full|script|lean]
                             [--seed-from-prior]
    python -m starforge job NAME --sources DIR [--rows 20]
    python -m starforge jobs

``load`` writes staging, dimension and fact tables into the warehouse folder (and, when
the session names no checkpoint folder, keeps checkpoints in ``<warehouse>/_spark_checkpoints``); with
``--seed-from-prior`` the ``prior_dim_*`` tables in the source folder give the starting
state of dimensions the warehouse does not hold yet. ``job`` runs one function of
``starforge.jobs`` (or ``starforge.streaming.jobs``) and prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

VARIANTS = ("full", "script", "lean")


def _job_table() -> dict:
    from starforge import jobs
    from starforge.streaming import jobs as stream_jobs

    table = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "sf_dir"]
                    and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
                table[name] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run a full load into a warehouse folder")
    load.add_argument("--sources", required=True, help="folder of <table>.parquet sources")
    load.add_argument("--warehouse", required=True, help="warehouse folder (shared storage)")
    load.add_argument("--variant", choices=VARIANTS, default="full")
    load.add_argument("--seed-from-prior", action="store_true",
                      help="start missing dimensions from the prior_dim_* source tables")
    load.add_argument("--parallelism", type=int, default=8,
                      help="independent steps of a phase run as this many concurrent jobs")
    load.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    job = sub.add_parser("job", help="run one named job and print its first rows")
    job.add_argument("name")
    job.add_argument("--sources", required=True)
    job.add_argument("--rows", type=int, default=20)
    job.add_argument("--master", default=None)
    sub.add_parser("jobs", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(_job_table())))
        return 0

    from pyspark.sql import SparkSession

    from starforge.session import RECOMMENDED_CONF, build_session

    if args.master:
        spark = build_session(master=args.master)
    else:
        builder = SparkSession.builder.appName("starforge")
        for k, v in RECOMMENDED_CONF.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()

    if args.command == "load":
        from starforge.plans.loads import FULL, LEAN, SCRIPT, prior_state, run_star_load
        from starforge.sources import ParquetSources, Warehouse

        if not (spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir()):
            # Unset: keep the upserts' checkpoints beside the warehouse, in the same storage.
            spark.sparkContext.setCheckpointDir(f"{args.warehouse.rstrip('/')}/_spark_checkpoints")

        src = ParquetSources(spark, args.sources)
        options = {"full": FULL, "script": SCRIPT, "lean": LEAN}[args.variant]
        prior = prior_state(src) if args.seed_from_prior else None
        result = run_star_load(src, Warehouse(spark, args.warehouse), prior=prior, options=options,
                               parallelism=args.parallelism)
        for table, version in result.versions.items():
            print(f"{table}: version {version}")
        return 0

    table = _job_table()
    if args.name not in table:
        print(f"unknown job {args.name!r}; see: python -m starforge jobs", file=sys.stderr)
        return 2
    table[args.name](spark, args.sources).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
