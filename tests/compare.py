"""Helpers to compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "product_category", "product_subcategory", "sales_territory", "product", "person",
    "sales_customer", "order_header", "order_detail", "prior_dim_product",
    "prior_dim_customer", "prior_dim_territory", "prior_dim_date",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, con, sql: str, check_columns: bool = True) -> None:
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = sorted((b - a).elements(), key=_key)[:5]
        extra = sorted((a - b).elements(), key=_key)[:5]
        raise AssertionError(
            f"rows differ: spark={sum(a.values())} reference={sum(b.values())}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}")
