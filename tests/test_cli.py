"""The command line runs a load into a warehouse folder and lists the jobs."""

from __future__ import annotations

from starforge.__main__ import main
from starforge.sources import Warehouse


def test_cli_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert "star_reload" in names and "daily_sales_stream" in names
    assert "sources" not in names


def test_cli_load_writes_all_tables(spark, sf0001, scratch, capsys):
    assert main(["load", "--sources", sf0001, "--warehouse", scratch, "--seed-from-prior"]) == 0
    out = capsys.readouterr().out
    wh = Warehouse(spark, scratch)
    for table in ("product_raw", "sales_raw", "dimproduct", "dimcustomer", "dimdate", "factsales"):
        assert f"{table}: version 1" in out
        assert wh.exists(table)
    assert wh.read("factsales").count() > 0


def test_cli_unknown_job_fails(spark, sf0001):
    assert main(["job", "no_such_job", "--sources", sf0001]) == 2
