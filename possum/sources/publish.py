"""Publishing results as partitioned Parquet tables, and reading them back."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.session import output_location, run_location
from possum.sources.storage import Storage


def source_key(location: str) -> str:
    """A short stable key of an input location, so tables built from different inputs never mix."""
    return hashlib.sha1(os.path.abspath(location).encode()).hexdigest()[:10]


def default_target(spark: SparkSession, name: str, location: str) -> str:
    return os.path.join(output_location(spark, name), source_key(location))


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of this run and read back, for work that several steps read."""
    path = run_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _builds(spark: SparkSession, target: str) -> list[str]:
    return [n for n in Storage(spark).list_names(target) if n.startswith("build-")]


def write_build(df: DataFrame, target: str, date_column: str, since: dt.date | None = None) -> None:
    """Publish ``df``, partitioned by ``date_column``, as the newest build of the table at ``target``.

    The build replaces all dates from ``since`` on, or the whole table, so a date that ``df`` no longer has
    vanishes from the table. It counts from the moment Spark marks the write as complete. A stopped
    run therefore changes nothing, and tables read earlier keep their files. Rows are dealt by date before
    writing; Spark splits large dates and joins small ones, so the number of files follows the amount of data.
    """
    builds = _builds(df.sparkSession, target)
    number = int(builds[-1].split("-")[1]) + 1 if builds else 1
    path = os.path.join(target, f"build-{number:08d}-from-{since or 'start'}")
    df.hint("rebalance", date_column).write.partitionBy(date_column).parquet(path)


def read_published(spark: SparkSession, target: str, like: DataFrame, date_column: str) -> DataFrame:
    """The published table at ``target`` with the columns of ``like``: each date from the newest build that covers it.

    Rows without a date come from the newest build of the whole table.
    """
    storage, day = Storage(spark), F.col(date_column)
    found, until = spark.createDataFrame([], like.schema), None
    for name in reversed(_builds(spark, target)):
        path = os.path.join(target, name)
        if not storage.exists(os.path.join(path, "_SUCCESS")):
            continue
        rows = spark.read.schema(like.schema).parquet(path).select(*like.columns)
        since = name.split("-from-")[1]
        if since == "start":
            return found.unionByName(rows if until is None else rows.where(day.isNull() | (day < F.lit(until))))
        first = dt.date.fromisoformat(since)
        if until is None or first < until:
            found = found.unionByName(rows if until is None else rows.where(day < F.lit(until)))
            until = first
    return found
