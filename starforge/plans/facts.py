"""Fact loads: staged sales lines -> fact rows keyed by the four dimensions.

The fact is a chain of inner lookups, so a line that misses any dimension is dropped,
by design of the star (``fact_drop_reasons`` in ``starforge.plans.checks`` makes
those drops visible). Each lookup broadcasts the dimension's (id, key) pairs when they
are small and falls back to a skew-aware shuffle join otherwise, so the large staged
table is never shuffled for a small dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starforge.operators.relational import BROADCAST_MAX_BYTES, date_cast_join, star_key_lookup
from starforge.schemas import WAREHOUSE, conform


@dataclass
class Dimensions:
    """The four dimensions a fact load resolves against, with optional known row counts."""

    dimdate: DataFrame
    dimproduct: DataFrame
    dimcustomer: DataFrame
    dimsalesterritory: DataFrame
    rows: dict[str, int] | None = None

    def count(self, name: str) -> int | None:
        return None if self.rows is None else self.rows.get(name)


def resolve_keys(sales_raw: DataFrame, dims: Dimensions,
                 broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Staged lines with datekey, productkey, customerkey and territorykey added."""
    with_date = date_cast_join(sales_raw, dims.dimdate, "orderdate",
                               dim_rows=dims.count("dimdate"),
                               broadcast_max_bytes=broadcast_max_bytes)
    return star_key_lookup(with_date, [
        (dims.dimsalesterritory, "territoryid", "territoryid", "territorykey",
         dims.count("dimsalesterritory")),
        (dims.dimproduct, "productid", "productid", "productkey", dims.count("dimproduct")),
        (dims.dimcustomer, "customerid", "customerid", "customerkey", dims.count("dimcustomer")),
    ], broadcast_max_bytes=broadcast_max_bytes)


def load_fact_sales(sales_raw: DataFrame, dims: Dimensions,
                    broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Nine-column fact: four keys, both order ids, quantity, price and line total."""
    return conform(resolve_keys(sales_raw, dims, broadcast_max_bytes), WAREHOUSE["factsales"])


def load_fact_sales_lean(sales_raw: DataFrame, dims: Dimensions,
                         broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Seven-column fact without order ids; identical rows are all kept."""
    return conform(resolve_keys(sales_raw, dims, broadcast_max_bytes),
                   WAREHOUSE["factsales_lean"])
