"""The two facts and their reconciliation as one release: tables by date that later jobs read by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.functions import calendar
from possum.operators import facts, reconcile
from possum.operators.headers import latest_versions, with_basket
from possum.rules import DEFAULT, Rules
from possum.sources import publish, tables
from possum.sources.snapshots import Snapshots

# Each table's date column.
DATES = {"fact_orders": "localDate", "fact_items": "localDate", "reconciliation": "LocalDate"}


def _root(spark: SparkSession, location: str, target: str | None) -> str:
    return target or publish.default_target(spark, "releases", location)


def published(spark: SparkSession, location: str, name: str, target: str | None = None) -> DataFrame:
    """Table ``name`` of the current release. ``facts.presentation_order`` sorts it for display."""
    root = _root(spark, location, target)
    found = Snapshots(spark, root).current()
    if found is None or name not in found[1]["tables"]:
        raise LookupError(f"no table {name} was published under {root}")
    schema = T.StructType.fromJson(found[1]["tables"][name])
    return spark.read.schema(schema).parquet(os.path.join(root, found[0], name)).select(*schema.names)


def publish_facts_and_reconciliation(spark: SparkSession, location: str, target: str | None = None,
                                     rules: Rules = DEFAULT) -> DataFrame:
    """Build and publish the order fact, the item fact and their reconciliation, and count what each date holds.

    All three tables become current at once, when the last one is written, so no reader mixes two runs and a stopped
    run changes nothing. A release is whole: dates that the sources no longer have are gone, and an order that
    moved stands under its new date only. The reconciliation is built from the two facts as written. Files hold one
    date each and are sorted as the table is presented. The tables are also views of the session under their names.

    Result: per table and date its rows, orders, ``total`` (of orders or items) and anomalies.
    """
    snapshots = Snapshots(spark, _root(spark, location, target))
    release, written = snapshots.begin(), {}

    def write(name: str, table: DataFrame, *order: str) -> None:
        path, date = os.path.join(snapshots.root, release, name), DATES[name]
        table.sortWithinPartitions(date, *order).write.partitionBy(date).parquet(path)
        written[name] = spark.read.schema(table.schema).parquet(path).select(*table.columns)

    src = tables.load_sources(spark, location)
    current = facts.stage(latest_versions(with_basket(src.orders)))
    # Headers are dealt by date before they get the many columns of their fact.
    dated = current.withColumn("_date", calendar.utc_date(F.col("order_date"))).hint("rebalance", "_date")
    write("fact_orders", facts.order_fact(dated, rules), F.desc("createdAt"))
    lines = facts.stage(facts.prepared_lines(src.lines, current, rules))
    items = facts.item_fact_of_prepared(current, lines, src.master, rules)
    write("fact_items", items.hint("rebalance", "localDate"), F.desc("localTime"), "refId")
    compared = reconcile.reconcile(written["fact_items"], written["fact_orders"], rules)
    write("reconciliation", compared.hint("rebalance", "LocalDate"), "RefId")
    snapshots.finish(release, {"tables": {name: table.schema.jsonValue() for name, table in written.items()}})
    for name, table in written.items():
        table.createOrReplaceTempView(name)

    def report(name: str, total: str | None, anomalies: bool) -> DataFrame:
        return written[name].groupBy(F.lit(name).alias("table_name"), F.col(DATES[name]).alias("localDate")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("refId").alias("orders"),
            (F.sum(total) if total else F.lit(None).cast("double")).alias("total"),
            (F.count_if("Is_Anomaly") if anomalies else F.lit(None).cast("long")).alias("anomalies"))

    return report("fact_orders", "total", False).unionByName(report("fact_items", "items_total", False)) \
        .unionByName(report("reconciliation", None, True))
