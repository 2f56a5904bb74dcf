"""Reading source tables with declared schemas.

A source is a name -> DataFrame mapping. ``ParquetSources`` reads a folder of Parquet
tables; ``starforge.sources.jdbc`` reads the same tables from a database. Every read
applies the declared schema, so column pruning and filters reach the Parquet scan and a
value that does not fit its type fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.schemas import PRIOR_DIMENSIONS, SOURCES


class ParquetSources(Mapping):
    """Tables stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""

    def __init__(self, spark: SparkSession, folder: str, pattern: str = "{folder}/{name}.parquet",
                 schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pattern = pattern
        self.schemas = dict(SOURCES, **PRIOR_DIMENSIONS) if schemas is None else schemas
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.pattern.format(folder=self.folder, name=name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in self.schemas:
                raise KeyError(name)
            self._cache[name] = table_scan(self.spark, self.path(name), self.schemas[name])
        return self._cache[name]

    def __iter__(self):
        return iter(self.schemas)

    def __len__(self):
        return len(self.schemas)


def table_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a whole Parquet table, with its declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
