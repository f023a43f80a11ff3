"""Extracts, publishing, incremental refresh, version merges and source validation.

Jobs that write take an optional target folder; by default they write under
the session's shared folder (``possum.session.shared_dir``), keyed by the
input location so that tables built from different inputs never mix.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.functions import calendar
from possum.functions.jsonarrays import is_json_array
from possum.operators import facts, reconcile
from possum.operators.headers import latest_versions
from possum.plans.facts import order_fact
from possum.rules import DEFAULT, Rules
from possum.sources import publish, schemas, tables
from possum.sources.snapshots import BucketedTable

UTC = dt.timezone.utc


def since_instant(since: str) -> Column:
    """The instant ``since`` 00:00 UTC as a timestamp literal, whatever the session zone."""
    d = dt.datetime.combine(dt.date.fromisoformat(since), dt.time(), UTC)
    return F.timestamp_micros(F.lit(int(d.timestamp()) * 1_000_000))


# --- extracts -------------------------------------------------------------------------

def extract_orders_since(spark: SparkSession, location: str, since: str = "2026-03-01") -> DataFrame:
    """Header rows placed on or after ``since`` (UTC), without the embedded order details.

    The date bound is pushed into the Parquet scan; repeated rows and versions stay as they are.
    """
    o = tables.orders(spark, location)
    return o.where(F.col("order_date") >= since_instant(since)).drop("order_details")


def extract_order_lines_since(spark: SparkSession, location: str, since: str = "2026-03-01") -> DataFrame:
    """Lines whose order has a header row placed on or after ``since``.

    A semi join keeps each line exactly as often as it is stored, however many
    header rows match, and drops lines without a header.
    """
    recent = tables.orders(spark, location).where(F.col("order_date") >= since_instant(since)).select("order_id")
    lines = tables.lines(spark, location)
    return lines.join(recent, "order_id", "left_semi").select(*lines.columns)


def extract_reconciliation_since(spark: SparkSession, location: str, since: str = "2026-03-01",
                                 rules: Rules = DEFAULT) -> DataFrame:
    """Reconciliation rows whose local date is on or after ``since``.

    Both facts take an order's date from its current header, so the headers are bounded first, and only their lines go
    through the item fact. Bundle components count with the order that they belong to.
    """
    src, first = tables.load_sources(spark, location), F.lit(dt.date.fromisoformat(since))
    recent = facts.stage(latest_versions(src.orders).where(calendar.utc_date(F.col("order_date")) >= first))
    lines = src.lines.join(recent.select("order_id"), "order_id", "left_semi").select(*src.lines.columns)
    return reconcile.reconcile(facts.item_fact(recent, lines, src.master, rules), facts.order_fact(recent, rules), rules)


# --- publishing ----------------------------------------------------------------------------

def publish_order_fact_by_date(spark: SparkSession, location: str, target: str | None = None,
                               name: str = "fact_orders", rules: Rules = DEFAULT) -> DataFrame:
    """Write the order fact partitioned by ``localDate`` and report each partition's row count.

    The table then holds exactly the new fact, also when an order has moved to another date.
    Rewriting the same input leaves it unchanged. The table is registered as ``name``.
    """
    fact = order_fact(spark, location, rules)
    target = target or publish.default_target(spark, "fact_orders", location)
    publish.write_build(fact, target, "localDate")
    table = publish.read_published(spark, target, fact, "localDate")
    table.createOrReplaceTempView(name)
    return table.groupBy("localDate").agg(F.count(F.lit(1)).alias("rows"))


def incremental_order_fact_refresh(spark: SparkSession, location: str, since: str = "2026-03-01",
                                   target: str | None = None, rules: Rules = DEFAULT) -> DataFrame:
    """Rebuild the published order fact for local dates on or after ``since`` only.

    All these dates are replaced at once when the write is complete, so a refresh that stops midway leaves the
    table as it was, and the next one reads the source as it is then. Dates before ``since`` are not touched.
    """
    target = target or publish.default_target(spark, "fact_orders", location)
    first = dt.date.fromisoformat(since)
    fact = order_fact(spark, location, rules)
    publish.write_build(fact.where(F.col("localDate") >= F.lit(first)), target, "localDate", first)
    table = publish.read_published(spark, target, fact, "localDate")
    return table.where(F.col("localDate") >= F.lit(first)).select("refId", "localDate", "total", "paymentStatus")


# --- current state of re-synced orders ------------------------------------------------------------

STATE_COLUMNS = ("order_id", "synced_at", "first_synced_at", "versions", "status", "payment_status",
                 "closed_date", "total_amount")
_PAYLOAD = ("status", "payment_status", "closed_date", "total_amount")


def version_rows(batch: DataFrame) -> DataFrame:
    """One row per distinct version ``(order_id, synced_at)`` of a batch, with its values.

    Rows equal in ``(order_id, synced_at)`` are copies, so any one of them
    stands for the version. The key includes ``synced_at``, so the versions
    of a much re-synced order spread over many partitions.
    """
    return batch.select("order_id", "synced_at", *_PAYLOAD).dropDuplicates(["order_id", "synced_at"])


def state_view(state: DataFrame) -> DataFrame:
    """Per order: the values of its newest version, its first sync time and its number of versions.

    One aggregation with partial aggregation: a much re-synced order is
    combined map-side before the shuffle.
    """
    newest = F.max_by(F.struct(*[F.col(c) for c in _PAYLOAD]), F.col("synced_at"))
    return state.groupBy("order_id").agg(
        F.max("synced_at").alias("synced_at"), F.min("synced_at").alias("first_synced_at"),
        F.count(F.lit(1)).alias("versions"), newest.alias("_newest"),
    ).select("order_id", "synced_at", "first_synced_at", "versions", *[F.col(f"_newest.{c}").alias(c) for c in _PAYLOAD])


def version_table(spark: SparkSession, root: str) -> BucketedTable:
    """The table of all distinct order versions seen so far.

    It holds one row per ``(order_id, synced_at)``, and merging is a set union (``version_rows``), so replaying a batch
    or splitting the input differently gives the same table; ``state_view`` reads the current row of every order.
    """
    fields = [f for f in schemas.ORDERS.fields if f.name in ("order_id", "synced_at", *_PAYLOAD)]
    return BucketedTable(spark, root, "order_id", T.StructType(fields))


def order_version_upsert(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Merge the export's order versions into the keyed current-state table and return it.

    Only the buckets that hold an order of the export are rewritten.
    """
    table = version_table(spark, target or publish.default_target(spark, "order_versions", location))
    table.merge(tables.orders(spark, location).where(F.col("order_id").isNotNull()), version_rows)
    return state_view(table.rows()).select(*STATE_COLUMNS)


# --- source validation -------------------------------------------------------------------------------

def _repeated(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _rule_report(table_name: str, flagged: DataFrame, rules: list[str]) -> DataFrame:
    """Violation counts per rule from distinct rows carrying ``_copies`` and one boolean per rule.

    ``repeated_row`` counts the copies beyond the first of each distinct row.
    """
    aggs = [F.sum(F.when(F.col(r), F.col("_copies")).otherwise(0)).alias(r) for r in rules if r != "repeated_row"]
    if "repeated_row" in rules:
        aggs.append(F.sum(F.col("_copies") - 1).alias("repeated_row"))
    totals = flagged.agg(F.sum("_copies").alias("_checked"), *aggs)
    stack = ", ".join(f"'{r}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r in rules)
    return totals.selectExpr(f"'{table_name}' AS table_name", f"stack({len(rules)}, {stack}) AS (rule, bad_rows)",
                             "CAST(coalesce(_checked, 0) AS BIGINT) AS checked_rows")


def _split(flagged: DataFrame, rules: list[str], columns: list[str], quarantine: str, clean: str) -> None:
    """Write failing rows and one copy of each passing row.

    A quarantine row is one distinct failing row with the names of the rules
    it breaks and the number of its copies that are quarantined: all copies
    when a row-level rule fails, else the copies beyond the first.
    """
    row_rules = [r for r in rules if r != "repeated_row"]
    failed = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in row_rules]), lambda x: x.isNotNull())
    rows = flagged.withColumn("_failed", failed)
    repeated = F.when(F.col("_copies") > 1, F.array(F.lit("repeated_row"))).otherwise(F.array())
    quarantined = rows.where((F.size("_failed") > 0) | (F.col("_copies") > 1)).select(
        *columns, F.concat(F.col("_failed"), repeated.cast("array<string>")).alias("rules"),
        F.when(F.size("_failed") > 0, F.col("_copies")).otherwise(F.col("_copies") - 1).alias("copies"))
    quarantined.write.parquet(quarantine)
    rows.where(F.size("_failed") == 0).select(*columns).write.parquet(clean)


def validation_run_folder(root: str) -> str:
    """A new folder for one validation run under ``root``; runs never overwrite each other."""
    stamp = dt.datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    return os.path.join(root, f"run={stamp}-{uuid.uuid4().hex[:8]}")


def load_validate_sources(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Read the three sources with declared schemas, count rule violations and split clean from failing rows.

    Reading fails when a declared column is missing. Identical rows are
    counted once per distinct row, so a large group of copies is never
    expanded: the quarantine keeps one row per distinct failing row with its
    rule names and number of copies. Whole rows of a table are moved and judged
    once; the clean and failing rows and the counts come from the staged verdicts.
    Each run writes ``clean/<table>`` and ``quarantine/<table>`` in a new
    ``run=<time>-<id>`` folder under ``target``.
    """
    root = validation_run_folder(target or publish.default_target(spark, "validated", location))
    src = tables.load_sources(spark, location)

    o = _repeated(src.orders).withColumns({
        "null_order_id": F.col("order_id").isNull(), "null_order_date": F.col("order_date").isNull(),
        "bad_order_details": F.coalesce(~is_json_array(F.col("order_details")), F.lit(False)),
        "bad_transactions": F.coalesce(~is_json_array(F.col("transactions")), F.lit(False)),
        "null_outlet_id": F.col("outlet_id").isNull()})
    order_rules = ["null_order_id", "null_order_date", "bad_order_details", "bad_transactions", "repeated_row",
                   "null_outlet_id"]

    known = src.orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    # Dealt by order, copies of a line meet where their order is looked up; lines without one spread by their own id.
    dealt = src.lines.withColumn("_order", F.coalesce("order_id", "order_detail_id")).repartition("_order")
    l_known = _repeated(dealt).join(known.withColumnRenamed("order_id", "_known"), F.col("_order") == F.col("_known"), "left")
    lf = l_known.withColumns({
        "null_order_id": F.col("order_id").isNull(), "null_order_detail_id": F.col("order_detail_id").isNull(),
        "orphan_line": F.col("order_id").isNotNull() & F.col("_known").isNull(),
        "bad_discounts": F.coalesce(~is_json_array(F.col("discounts")), F.lit(False))}).drop("_known", "_order")
    line_rules = ["null_order_id", "null_order_detail_id", "orphan_line", "repeated_row", "bad_discounts"]

    w = Window.partitionBy("country", "sic").orderBy(F.col("sic_category_1").asc_nulls_first())
    m = (src.master.withColumn("_rank", F.row_number().over(w))
         .withColumns({"repeated_sic": F.col("_rank") > 1, "_copies": F.lit(1).cast("bigint")}).drop("_rank"))
    master_rules = ["repeated_sic"]

    reports = []
    for name, flagged, rules, cols in (("pos_orders", o, order_rules, src.orders.columns),
                                       ("pos_order_lines", lf, line_rules, src.lines.columns),
                                       ("product_master", m, master_rules, src.master.columns)):
        judged = publish.stage(flagged, f"judged-{name}")
        _split(judged, rules, list(cols), os.path.join(root, "quarantine", name), os.path.join(root, "clean", name))
        reports.append(_rule_report(name, judged, rules))
    return reduce(DataFrame.unionByName, reports)
