"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.session import run_location

# Words are runs of anything but ASCII white space, the same split that ``bytes.split()`` makes.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The corpus table ``name`` (one Parquet file or folder) under ``location``."""
    return spark.read.parquet(os.path.join(location, f"{name}.parquet"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a folder of this run in the shared folder, and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost. The shuffle
    files of the written plan are freed at once instead of whenever the driver collects its garbage.
    """
    spark, clean = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = run_location(spark, name), spark.conf.get(clean)
    spark.conf.set(clean, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(clean, before)
    return spark.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_id`` and ``_body``, which name a row also where ids are null or repeated.

    ``_id`` is the document id with null replaced, ``_body`` a hash of the text. Rows equal in both
    are exact repeats and share whatever is found for either of them.
    """
    return docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63)).cast("long")),
        "_body": F.xxhash64(text)})


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, and all other columns in ``_others``, where their names clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(None).cast("boolean")).alias("_others"))


def brought_back(found: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """``found`` with the columns of ``docs``, as they were before ``set_apart``, and then the columns ``added``."""
    return found.select(*(F.col(c) if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c)
                          for c in docs.columns), *added)


def word_split(text: Column) -> Column:
    """The words of ``text``; an empty array for null, empty and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def numbered(df: DataFrame, group: Sequence[str], order: str, rows_per_part: int = 200_000) -> DataFrame:
    """``df`` with ``_rank``: 0, 1, 2, ... within each ``group``, also where one group holds most rows.

    Each group is cut by a hash of ``order`` into parts of about ``rows_per_part`` rows. Rows are
    ranked inside their part, and a part starts where the parts before it end, which follows from
    one count per part. ``df`` is read twice, so it should be a written table.
    """
    parts = max(1, df.count() // rows_per_part)
    cut = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    sizes = cut.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(*group, "_part", (F.sum("_n").over(Window.partitionBy(*group).orderBy("_part"))
                                            - F.col("_n")).alias("_before"))
    local = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(order)) - 1
    return cut.withColumn("_local", local).join(before, [*group, "_part"]).withColumn(
        "_rank", F.col("_before") + F.col("_local")).drop("_part", "_local", "_before")


def in_order(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``df`` as a written table with ``_rank``: the place 0, 1, 2, ... of each row within ``group`` by ``order``.

    Rows are dealt by range, so a group that holds most rows spreads over many tasks. Row numbers follow the order
    inside a task, and one count per task and group says where each begins. ``group`` has no nulls.
    """
    keys = [group, *order]
    rows = staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(
        {"_row": F.monotonically_increasing_id(), "_part": F.spark_partition_id()}), "ordered-rows")
    parts = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    starts = parts.select(group, "_part", (before - F.col("_first")).alias("_shift"))
    return rows.join(starts, [group, "_part"]).withColumn("_rank", F.col("_row") + F.col("_shift")) \
        .drop("_row", "_part", "_shift")
