"""Tables in parts, of which a change rewrites only those it touches.

A part holds the rows whose integer key lies in one range. A list, itself a table of the
warehouse, says where the files of each part are. A change writes the touched parts to new
files and then a new version of the list, which makes it visible all at once. So a change that
fails or stops leaves the table as it was, and other parts keep their files.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.sources.warehouse import Warehouse

ROWS_PER_PART = 10_000_000
_PART = "_part"


class PartedTable:
    """A table of ``wh`` split by ranges of ``key``, an integer column that is never NULL.

    The width of the ranges is set when the table is first written, so that a part then holds about
    ``rows_per_part`` rows. Without a ``schema``, that of the files counts. Like ``Warehouse``, this
    assumes one writer per table.
    """

    def __init__(self, wh: Warehouse, name: str, key: str, schema: StructType | None = None,
                 rows_per_part: int = ROWS_PER_PART):
        self.wh, self.name, self.key, self.schema, self.rows_per_part = wh, name, key, schema, rows_per_part
        self.list_name = f"{name}_parts"

    def exists(self) -> bool:
        return self.wh.exists(self.list_name)

    def parts(self) -> dict[int, str]:
        """The folder of each part, below the warehouse's root."""
        return {row["part"]: row["folder"] for row in self._list() if row["folder"]}

    def read(self) -> DataFrame:
        return self._read(self.parts().values())

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is in ``keys``; reads only the parts that may hold them."""
        parts = self.parts()
        touched = self._touched(keys, self._width()) if parts else []
        rows = self._read(parts[p] for p in touched if p in parts)
        return rows.join(keys.select(self.key), self.key, "left_semi").select(rows.columns)

    def replace(self, keys: DataFrame, rows: DataFrame) -> list[int]:
        """Replace all rows of ``keys`` by ``rows``, whose keys are among them; returns the parts written.

        The first call creates the table.
        """
        if not self.exists():
            return self._write(rows, {}, self._fitting_width(rows), [])
        parts, width = self.parts(), self._width()
        touched = self._touched(keys, width)
        if not touched:
            return []
        old = [parts[p] for p in touched if p in parts]
        if old:
            rows = rows.unionByName(self._read(old).join(keys.select(self.key), self.key, "left_anti"))
        return self._write(rows, parts, width, touched)

    def _list(self) -> list:
        return self.wh.read(self.list_name).collect() if self.exists() else []  # one row for each part

    def _width(self) -> int:
        return next((row["width"] for row in self._list()), 1)

    def _fitting_width(self, rows: DataFrame) -> int:
        n, low, high = rows.agg(F.count("*"), F.min(self.key), F.max(self.key)).first()
        return math.ceil((high - low + 1) / math.ceil(n / self.rows_per_part)) if n else 1 << 20

    def _part(self, width: int):
        return F.floor(F.col(self.key) / F.lit(width)).cast("long")

    def _touched(self, keys: DataFrame, width: int) -> list[int]:
        return sorted(row[0] for row in keys.select(self._part(width)).distinct().collect())

    def _read(self, folders) -> DataFrame:
        paths = [f"{self.wh.root}/{folder}" for folder in folders]
        if not paths:
            return self.wh.spark.createDataFrame([], self.schema)
        reader = self.wh.spark.read
        return (reader.schema(self.schema) if self.schema is not None else reader).parquet(*paths)

    def _write(self, rows: DataFrame, parts: dict[int, str], width: int, touched: list[int]) -> list[int]:
        folder = f"{self.name}/{uuid.uuid4().hex[:12]}"
        # Rebalancing gathers a part in few files and still splits a very large one.
        (rows.withColumn(_PART, self._part(width)).hint("rebalance", _PART)
         .write.partitionBy(_PART).parquet(f"{self.wh.root}/{folder}"))
        written = {int(name.partition("=")[2]): f"{folder}/{name}"
                   for name in self.wh.folders(folder) if name.startswith(f"{_PART}=")}
        listed = {**{p: path for p, path in parts.items() if p not in touched}, **written}
        # The row without a part keeps the width of a table without rows.
        entries = [(None, None, width), *((p, path, width) for p, path in sorted(listed.items()))]
        self.wh.write(self.list_name, self.wh.spark.createDataFrame(entries, "part long, folder string, width long").coalesce(1))
        return sorted(written)
