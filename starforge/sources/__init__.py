"""Sources and sinks: Parquet source folders, the versioned warehouse, and JDBC."""

from starforge.sources.catalog import ParquetSources, table_scan
from starforge.sources.warehouse import Warehouse

__all__ = ["ParquetSources", "Warehouse"]
