"""Spark session settings and shared storage locations for possum jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "possum",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (the Spark UI stays off).

    Without ``shuffle_partitions`` a local session takes 8, and a cluster keeps its own setting.
    """
    b = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    if shuffle_partitions or master.startswith("local"):
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` as set on the session (or on the
    SparkContext). When neither is set, a local session uses a ``possum`` folder under
    its warehouse directory, registered as the checkpoint directory so that
    ``DataFrame.checkpoint()`` works too. A cluster must name a folder that all its machines share.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    d = os.path.join(warehouse, "possum")
    spark.sparkContext.setCheckpointDir(d)
    return d


def output_location(spark: SparkSession, name: str) -> str:
    """A stable folder for the published table ``name`` in the shared folder."""
    return os.path.join(shared_dir(spark), "tables", name)


def run_location(spark: SparkSession, name: str) -> str:
    """A folder for this run only (never reused), for side outputs of one job run."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
