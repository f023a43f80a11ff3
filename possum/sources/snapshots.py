"""Tables kept as numbered snapshots, and keyed tables of which a merge rewrites only the buckets it touches."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.sources.storage import Storage

RECORD = "_record.json"


class Snapshots:
    """Numbered folders under ``root``; the newest finished one is current.

    A snapshot is finished by its record, a small file written last. A run that stops before leaves a folder without
    one, which no reader looks at. Finished snapshots never change, so tables read earlier keep their files. One job
    at a time may write under a ``root``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root, self._storage = root, Storage(spark)

    def _names(self) -> list[str]:
        return [n for n in self._storage.list_names(self.root) if n.startswith("snapshot-")]

    def current(self) -> tuple[str, dict] | None:
        """Name and record of the current snapshot."""
        for name in reversed(self._names()):
            record = os.path.join(self.root, name, RECORD)
            if self._storage.exists(record):
                return name, json.loads(self._storage.read_text(record))
        return None

    def begin(self) -> str:
        """The name of a new snapshot."""
        names = self._names()
        return f"snapshot-{int(names[-1].split('-')[1]) + 1 if names else 1:08d}"

    def finish(self, name: str, record: dict) -> None:
        """Make ``name`` the current snapshot."""
        self._storage.write_whole(os.path.join(self.root, name, RECORD), json.dumps(record))


class BucketedTable:
    """A table of rows with a key, dealt to buckets by a hash of it.

    A merge rewrites the buckets that hold a key of the batch, and the record says which snapshot holds each bucket. The
    number of buckets is fixed when the table is made.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, buckets: int = 64):
        self.spark, self.key, self.schema, self.buckets = spark, key, schema, buckets
        self.snapshots = Snapshots(spark, root)

    def _record(self) -> dict:
        found = self.snapshots.current()
        return found[1] if found else {"buckets": self.buckets, "places": {}, "merged": {}}

    def _rows(self, places: dict[str, str]) -> DataFrame:
        paths = [os.path.join(self.snapshots.root, name, f"bucket={b}") for b, name in places.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def rows(self) -> DataFrame:
        """All current rows; none if nothing was merged yet."""
        return self._rows(self._record()["places"])

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame],
              source: str | None = None, number: int = 0) -> list[int]:
        """Merge ``batch`` and return the buckets it rewrote.

        ``combine`` takes the old and new rows of these buckets together and returns what is to be kept of them, at least
        one row of each key. With a ``source``, batches have a ``number`` that rises, and one merged before is left out.
        """
        record = self._record()
        if source is not None and record["merged"].get(source, -1) >= number:
            return []
        bucket = F.pmod(F.xxhash64(self.key), F.lit(record["buckets"])).cast("int")
        incoming = batch.select(*self.schema.names)
        touched = sorted(r[0] for r in incoming.select(bucket).distinct().collect())
        name = self.snapshots.begin()
        if touched:
            old = self._rows({str(b): record["places"][str(b)] for b in touched if str(b) in record["places"]})
            # Spark splits large buckets over several files and writes small ones together.
            combine(old.unionByName(incoming)).withColumn("bucket", bucket).hint("rebalance", "bucket") \
                .write.partitionBy("bucket").parquet(os.path.join(self.snapshots.root, name))
        record["places"] |= {str(b): name for b in touched}
        if source is not None:
            record["merged"][source] = number
        self.snapshots.finish(name, record)
        return touched
