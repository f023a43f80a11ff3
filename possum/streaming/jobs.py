"""Structured Streaming jobs over the order and line exports.

Each job reads its export as a file stream with the declared schema, keeps
its progress in a checkpoint and writes through a sink that is idempotent
per micro-batch id, so a restart after a stop replays at most the
unfinished batch and never applies a batch twice:

* ``stream_order_upsert``       - keyed current state of every order
* ``stream_line_ingest``        - deduplicated line table (streaming dedupe state)
* ``stream_daily_outlet_sales`` - daily outlet sales, with late rows set aside

The jobs run with ``trigger(availableNow=True)``: they process what has
arrived and stop, which is how a scheduled incremental job runs; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.functions import calendar
from possum.plans.extracts import STATE_COLUMNS, state_view, version_rows, version_table
from possum.sources import publish, schemas, tables
from possum.sources.snapshots import BucketedTable
from possum.sources.storage import Storage


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or a single Parquet file."""
    fs = Storage(spark)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    is_dir = fs.exists(path) and bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
                                      .getFileStatus(jpath).isDirectory())
    # A file stream lists a folder or a glob; a one-character class matches exactly the single file.
    source = path if is_dir else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _locations(spark: SparkSession, name: str, location: str, target: str | None,
               checkpoint: str | None) -> tuple[str, str]:
    root = target or publish.default_target(spark, name, location)
    return root, checkpoint or os.path.join(root + "_checkpoint")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- order upsert ------------------------------------------------------------------------

def stream_order_upsert(spark: SparkSession, location: str, source: str | None = None,
                        target: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current state of every order up to date from the order export read as a stream.

    Each micro-batch's distinct versions are merged into the table of versions (a set union), which
    rewrites only the buckets that hold an order of the batch; the current row of an order is its
    newest version. The table remembers the last batch of each checkpoint, so a replayed batch is
    skipped, and the final state equals one merge of the whole export.
    """
    root, ckpt = _locations(spark, "order_versions_stream", location, target, checkpoint)
    table = version_table(spark, root)
    src = stream_source(spark, source or tables.table_path(location, "pos_orders"), schemas.ORDERS,
                        max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.where(F.col("order_id").isNotNull()), version_rows, ckpt, batch_id)

    _run(src.writeStream.foreachBatch(merge).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    return state_view(table.rows()).select(*[c for c in STATE_COLUMNS if c != "closed_date"])


# --- line ingest ----------------------------------------------------------------------------

LINE_COLUMNS = ("order_detail_id", "order_id", "parent_order_detail_id", "sku", "quantity", "total_order_amount")


def stream_line_ingest(spark: SparkSession, location: str, source: str | None = None,
                       target: str | None = None, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest order lines exactly once into a table with one row per ``order_detail_id``.

    Streaming deduplication keeps the ids already written in the state
    store (saved with the checkpoint), so a line repeated in a later batch
    or after a restart is dropped; the file sink commits each batch in its
    metadata log, so readers never see a partial batch.
    """
    root, ckpt = _locations(spark, "lines_stream", location, target, checkpoint)
    src = stream_source(spark, source or tables.table_path(location, "pos_order_lines"), schemas.ORDER_LINES,
                        max_files_per_trigger)
    deduped = src.where(F.col("order_detail_id").isNotNull()).dropDuplicates(["order_detail_id"])
    _run(deduped.writeStream.format("parquet").option("path", root).option("checkpointLocation", ckpt)
         .outputMode("append").trigger(availableNow=True).start())
    return spark.read.schema(schemas.ORDER_LINES).parquet(root).select(*LINE_COLUMNS)


# --- daily outlet sales ------------------------------------------------------------------------

_DAILY_STATE = ("order_id", "outlet_id", "order_date", "synced_at", "total_amount")


def _newest(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in _DAILY_STATE[1:]]), F.col("synced_at")).alias("_n"))
    return newest.select("order_id", *[F.col(f"_n.{c}").alias(c) for c in _DAILY_STATE[1:]])


def stream_daily_outlet_sales(spark: SparkSession, location: str, lateness_days: float = 2.0,
                              source: str | None = None, target: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily outlet order counts and amounts from the order stream, late rows set aside.

    A row is late when it reached the export more than ``lateness_days``
    after the order was placed; late rows go to the ``late`` table (one
    folder per batch id, rewritten on replay) and never count. On-time rows
    are merged into a per-order table (newest on-time version wins), of which
    a batch rewrites only the buckets of its orders, and the daily result is aggregated from it.
    """
    root, ckpt = _locations(spark, "daily_outlet_sales_stream", location, target, checkpoint)
    fields = [schemas.ORDERS[c] for c in _DAILY_STATE]
    state = BucketedTable(spark, os.path.join(root, "orders"), "order_id", T.StructType(fields))
    late_root = os.path.join(root, "late")
    src = stream_source(spark, source or tables.table_path(location, "pos_orders"), schemas.ORDERS,
                        max_files_per_trigger)
    limit_us = int(dt.timedelta(days=lateness_days).total_seconds() * 1_000_000)
    lag = F.unix_micros("synced_at") - F.unix_micros("order_date")
    flagged = src.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull()).withColumn(
        "_late", lag > F.lit(limit_us))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.where("_late").drop("_late").write.mode("overwrite").parquet(
            os.path.join(late_root, f"batch={batch_id:08d}"))
        state.merge(batch.where(~F.col("_late")), _newest, ckpt, batch_id)

    _run(flagged.writeStream.foreachBatch(apply).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    return state.rows().groupBy("outlet_id", calendar.utc_date(F.col("order_date")).alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The side table of late order rows written by ``stream_daily_outlet_sales``."""
    return spark.read.schema(schemas.ORDERS).parquet(os.path.join(root, "late"))
