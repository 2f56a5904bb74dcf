"""Property tests: the upsert against a plain-Python model of a Type 1 upsert."""

from __future__ import annotations

import bisect

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators import scd

ids = st.integers(min_value=-50, max_value=10**12)
names = st.one_of(st.none(), st.text(alphabet="ab ", max_size=3))


def model_upsert(target: list[tuple], source: list[tuple]) -> dict:
    """Type 1 upsert on dicts: id -> (key, name)."""
    out = {i: (k, n) for k, i, n in target}
    top = max([k for k, _, _ in target], default=0)
    fresh = sorted(i for i, _ in source if i not in out)
    numbered = {i: top + n + 1 for n, i in enumerate(fresh)}
    for i, n in source:
        out[i] = (out[i][0] if i in out else numbered[i], n)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(target_ids=st.sets(ids, max_size=8), source=st.dictionaries(ids, names, max_size=8),
       small_batch=st.booleans(), data=st.data())
def test_upsert_matches_model(spark, target_ids, source, small_batch, data):
    keys = data.draw(st.lists(st.integers(1, 10**6), min_size=len(target_ids),
                              max_size=len(target_ids), unique=True))
    target = [(k, i, data.draw(names)) for k, i in zip(keys, sorted(target_ids))]
    src_rows = sorted(source.items())
    t_df = spark.createDataFrame(target, "k long, id long, name string")
    s_df = spark.createDataFrame(src_rows, "id long, name string")
    got = {r["id"]: (r["k"], r["name"]) for r in
           scd.scd1_upsert(t_df, s_df, ["id"], "k", ["name"], small_batch=small_batch).collect()}
    assert got == model_upsert(target, src_rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.sets(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=60),
       per_bucket=st.integers(1, 9), start=st.integers(0, 10**9))
def test_numbering_is_global_order(spark, values, per_bucket, start):
    df = spark.createDataFrame([(v,) for v in values], "id long")
    out = scd.assign_surrogate_keys(df, "id", "k", start, rows_per_bucket=per_bucket)
    got = sorted((r["id"], r["k"]) for r in out.collect())
    assert got == [(v, start + n + 1) for n, v in enumerate(sorted(values))]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(bounds=st.sets(st.integers(-1000, 1000), max_size=40),
       values=st.lists(st.integers(-1100, 1100), min_size=1, max_size=50))
def test_bucket_counts_bounds(spark, bounds, values):
    ordered = sorted(bounds)
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r["_bucket"] for r in scd._with_bucket(df, df["v"], ordered).collect()]
    assert got == [bisect.bisect_right(ordered, v) for v in values]
