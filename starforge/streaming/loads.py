"""Structured Streaming versions of the loads.

* ``start_fact_append``: order lines arrive as a stream, pair with the (static) order
  headers, resolve against the dimensions and are appended to the fact through Spark's
  file sink, whose commit log makes every micro-batch land exactly once across restarts.
* ``start_sales_extract``: order headers and order lines both arrive as streams. Each waits in the
  join's state for partners that come later, however much later, so the state grows with the
  tables. It is kept in RocksDB, on disk, and saved with the checkpoint.
* ``start_dimension_upsert``: source rows arrive as a stream; each micro-batch is
  staged and upserted into a dimension. Only the members a batch touches are joined (the
  batch's ids split the dimension with broadcastable semi and anti joins), and only the parts
  of the table that hold them are written, all or nothing. An upsert applied twice gives the
  same table, so a batch replayed after a restart does no harm.
* ``start_latest_revision``: order headers arrive as a stream; each micro-batch is
  merged into the current-order table, a higher revision replacing a lower one. As with
  the upserts, only the rows of the batch's orders are merged.
* ``start_daily_totals``: a stateful streaming aggregation of line counts, quantities
  and totals per order date; changed days are merged into the output table after each
  micro-batch. There is no watermark, so a line arriving long after its order date
  still counts; the state holds one row per calendar day.

Progress is kept in checkpoint folders under the warehouse root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starforge.operators.dedup import latest_per_key
from starforge.plans.extract import extract_sales
from starforge.plans.facts import Dimensions, load_fact_sales
from starforge.schemas import AMOUNT
from starforge.sources.parts import ROWS_PER_PART, PartedTable
from starforge.sources.warehouse import Warehouse


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet folder (or single file) with a declared schema.

    The file source watches a folder or a glob pattern; a single file is turned into
    a pattern that matches only itself.
    """
    path = path.rstrip("/")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_checkpoints/{name}"


def start_fact_append(lines: DataFrame, header: DataFrame, dims: Dimensions, wh: Warehouse,
                      table: str = "factsales_stream", available_now: bool = True) -> StreamingQuery:
    """Append fact rows for streamed order lines; exactly once across restarts."""
    staged = extract_sales(header, lines)
    fact = load_fact_sales(staged, dims)
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", _checkpoint(wh, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(wh.table_path(table))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start_sales_extract(headers: DataFrame, lines: DataFrame, wh: Warehouse, table: str = "sales_raw_stream",
                        available_now: bool = True) -> StreamingQuery:
    """Append each pair of a streamed header and a streamed line once both are there.

    The result is that of ``extract_sales`` over both tables, exactly once across restarts. A header
    sent again pairs with all lines of its order, earlier ones included.
    """
    writer = (extract_sales(headers, lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", _checkpoint(wh, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = wh.spark.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, ROCKSDB)  # read when the query starts
    try:
        return writer.start(wh.table_path(table))
    finally:
        conf.set(_STATE_STORE, before)


def read_appended(wh: Warehouse, table: str = "factsales_stream",
                  schema: StructType | None = None) -> DataFrame:
    """The appended fact, read through the file sink's commit log."""
    reader = wh.spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(wh.table_path(table))


def start_dimension_upsert(rows: DataFrame, wh: Warehouse, table: str,
                           apply: Callable[[DataFrame, DataFrame], DataFrame],
                           initial: DataFrame, key: str, version_col: str = "modifieddate",
                           available_now: bool = True, rows_per_part: int = ROWS_PER_PART) -> StreamingQuery:
    """Upsert each micro-batch into ``table`` with ``apply(current, batch) -> next``.

    If a batch holds a ``key`` more than once, its row with the highest ``version_col`` counts, as it
    would had the rows come in batches of their own. The table starts as ``initial`` when the
    warehouse does not hold it yet. It is kept in parts by ``key``; those without a row of the batch
    are not written.
    """
    kept = PartedTable(wh, table, key, rows_per_part=rows_per_part)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = latest_per_key(batch, key, version_col).persist()
        try:
            ids = batch.select(key)
            upserted = apply(kept.read() if kept.parts() else initial, batch)
            kept.replace(ids, upserted.join(ids, key, "left_semi") if kept.exists() else upserted)
        finally:
            batch.unpersist()

    writer = (rows.writeStream.foreachBatch(merge)
              .option("checkpointLocation", _checkpoint(wh, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_latest_revision(headers: DataFrame, wh: Warehouse, table: str = "order_header_current",
                          key: str = "salesorderid", version_col: str = "revisionnumber",
                          available_now: bool = True, rows_per_part: int = ROWS_PER_PART) -> StreamingQuery:
    """Keep one row per ``key``: a streamed row replaces the kept one if its version is higher.

    The table is kept in parts by ``key``; only those with rows of the batch are read and written.
    """
    kept = PartedTable(wh, table, key, headers.schema, rows_per_part)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = latest_per_key(batch, key, version_col).persist()
        try:
            known = kept.rows_of(batch)
            kept.replace(batch, latest_per_key(known.unionByName(batch), key, version_col))
        finally:
            batch.unpersist()

    writer = (headers.writeStream.foreachBatch(merge)
              .option("checkpointLocation", _checkpoint(wh, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_totals(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Running line count, quantity and line total per calendar date of the order."""
    h = (header.where(F.col("orderdate").isNotNull())
         .select("salesorderid", F.col("orderdate").cast("date").alias("order_date")))
    pairs = lines.select("salesorderid", "orderqty", "linetotal").join(h, "salesorderid")
    return pairs.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("orderqty").cast("long").alias("total_orderqty"),
        F.sum("linetotal").cast(AMOUNT).alias("total_linetotal"))


def start_daily_totals(lines: DataFrame, header: DataFrame, wh: Warehouse,
                       table: str = "daily_sales", available_now: bool = True) -> StreamingQuery:
    """Stream ``daily_totals`` in update mode, merging changed days into ``table``."""
    def merge(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()  # else the stream's state would be computed for each use
        try:
            kept = wh.read(table, changed.schema).join(changed.select("order_date"), "order_date", "left_anti")
            wh.write(table, kept.unionByName(changed))
        finally:
            changed.unpersist()

    writer = (daily_totals(lines, header).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", _checkpoint(wh, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
