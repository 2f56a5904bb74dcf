"""Lines that wait for a late member are loaded exactly once, and the rest keep waiting."""

from __future__ import annotations

import pytest

from starforge import jobs
from starforge.plans import waiting
from starforge.plans.facts import Dimensions
from starforge.plans.loads import prior_state
from starforge.schemas import WAREHOUSE, conform
from starforge.sources import Warehouse

KEYS = ("productkey", "customerkey", "territorykey")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_late_members_complete_the_fact(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    fact = jobs.late_member_fact_load(spark, sf0001, wh)
    assert {True, False} == {r[0] for r in fact.select("was_waiting").distinct().collect()}
    assert rows(fact.drop("was_waiting", *KEYS)) == rows(jobs.star_reload(spark, sf0001).drop(*KEYS))
    dropped = jobs.fact_dropped_lines(spark, sf0001)
    assert rows(waiting.waiting_lines(wh).select(dropped.columns)) == rows(dropped)

    now = {name: wh.read(name, WAREHOUSE[name]) for name in prior_state(jobs.sources(spark, sf0001))}
    waiting.load_waiting(wh, Dimensions(**now))
    assert rows(waiting.loaded_fact(wh)) == rows(fact)
    assert rows(waiting.waiting_lines(wh).select(dropped.columns)) == rows(dropped)


def test_stopped_load_is_repeated_whole(spark, sf0001, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    src = jobs.sources(spark, sf0001)
    dims = Dimensions(**{name: conform(df, WAREHOUSE[name]) for name, df in prior_state(src).items()})
    lines = jobs.extract.extract_sales(src["order_header"], src["order_detail"])
    write = Warehouse.write

    def stopping(self, table, df):
        if table == waiting.LOADS:
            raise RuntimeError("stopped")
        return write(self, table, df)

    monkeypatch.setattr(Warehouse, "write", stopping)
    with pytest.raises(RuntimeError):
        waiting.load_lines(wh, lines, dims, "a")
    assert waiting.loaded_fact(wh).count() == waiting.waiting_lines(wh).count() == 0
    monkeypatch.setattr(Warehouse, "write", write)
    for batch in ("a", "a"):  # the second time it is known to be loaded
        waiting.load_lines(wh, lines, dims, batch)
    assert waiting.loaded_fact(wh).count() + waiting.waiting_lines(wh).count() == lines.count()
