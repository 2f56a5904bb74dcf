"""Collapsing re-sent rows: latest revision per key and one row per repeated key.

Both are single aggregations with map-side partial aggregation, so a key sent many
times is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``version_col``.

    Rows with equal key and version must be copies of each other (any one is returned).
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(version_col)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables in which rows sharing a key are exact copies."""
    return df.dropDuplicates([key])
