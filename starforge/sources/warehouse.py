"""A folder of tables that are replaced all-or-nothing.

Parquet folders have no transactions: overwriting a path that the plan also reads
destroys the data, and a write that fails part-way leaves a broken table. Here every
write goes to a new numbered version folder, and only after Spark's write job has
committed is a ``_COMMITTED`` marker created in it (a single-file create, atomic on
HDFS, local disks and object stores). Readers take the highest version with the marker,
so a failed or stopped write is never seen and the previous complete version stays
current. This assumes one writer per table.

Paths go through Hadoop's FileSystem, so the same code works on local disk, HDFS or
object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})$")
COMMITTED = "_COMMITTED"


class Warehouse:
    """Versioned tables under one root folder: ``root/<table>/v00000001/...``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    # -- paths -------------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def folders(self, below: str) -> list[str]:
        """Names of the folders in ``below``, a path under the root."""
        found = self._fs.listStatus(self._Path(f"{self.root}/{below}"))
        return [status.getPath().getName() for status in found if status.isDirectory()]

    def _versions(self, table: str) -> list[tuple[int, bool]]:
        path = self._Path(self.table_path(table))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                done = self._fs.exists(self._Path(status.getPath(), COMMITTED))
                out.append((int(m.group(1)), done))
        return sorted(out)

    def committed_versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first; earlier versions stay readable."""
        return [v for v, ok in self._versions(table) if ok]

    def current_version(self, table: str) -> int | None:
        done = [v for v, ok in self._versions(table) if ok]
        return done[-1] if done else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_path(table)}/v{version:08d}"

    # -- read / write ----------------------------------------------------------------
    def read(self, table: str, schema: StructType | None = None,
             version: int | None = None) -> DataFrame:
        """The latest committed version, or the given committed ``version``; an empty frame
        of ``schema`` if the table has none."""
        if version is not None and version not in self.committed_versions(table):
            raise FileNotFoundError(f"table {table!r} has no committed version {version}")
        version = version if version is not None else self.current_version(table)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no complete version in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(table, version))

    def write(self, table: str, df: DataFrame) -> int:
        """Write ``df`` as a new version; it becomes visible only once complete."""
        versions = self._versions(table)
        version = (versions[-1][0] + 1) if versions else 1
        path = self.version_path(table, version)
        df.write.mode("errorifexists").parquet(path)
        self._fs.create(self._Path(path, COMMITTED), False).close()
        return version

    def row_count(self, table: str) -> int:
        """Rows of the current version (reads only Parquet footers, no column data)."""
        if not self.exists(table):
            return 0
        return self.spark.read.parquet(
            self.version_path(table, self.current_version(table))).count()
