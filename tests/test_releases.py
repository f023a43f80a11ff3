"""The published release of facts and reconciliation. All orders are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from possum.operators.facts import order_fact, presentation_order, stage
from possum.operators.headers import latest_versions, with_basket
from possum.plans import facts, releases
from possum.sources import tables
from tests.builders import DAY, line, order, write_tables
from tests.frames import assert_same_rows


def _export(spark, folder, moved=False):
    orders = [order("A", total_order_amount=10.0), order("B", order_date=DAY + dt.timedelta(hours=2), total_order_amount=20.0),
              order("C", total_order_amount=5.0, order_date=DAY - dt.timedelta(days=3))]
    if moved:
        later = DAY + dt.timedelta(days=1)
        orders = [*orders[:2], order("A", total_order_amount=11.0, order_date=later, synced_at=later)]
    return write_tables(spark, str(folder), orders, [line(f"{o}-1", o, total_order_amount=10.0) for o in "ABC"])


def _report(df):
    return {(r.table_name, r.localDate.day): (r.rows, r.orders, r.total, r.anomalies) for r in df.collect()}


def test_a_release_replaces_the_one_before(spark, tmp_path):
    target = str(tmp_path / "out")
    before, after = _export(spark, tmp_path / "before"), _export(spark, tmp_path / "after", moved=True)
    first = _report(releases.publish_facts_and_reconciliation(spark, before, target))
    day = DAY.day
    assert first == {
        ("fact_orders", day): (2, 2, 30.0, None), ("fact_items", day): (4, 2, 20.0, None), ("reconciliation", day): (2, 2, None, 1),
        ("fact_orders", 27): (1, 1, 5.0, None), ("fact_items", 27): (2, 1, 10.0, None), ("reconciliation", 27): (1, 1, None, 1)}
    assert _report(releases.publish_facts_and_reconciliation(spark, before, target)) == first
    old = releases.published(spark, before, "fact_orders", target)
    moved = releases.publish_facts_and_reconciliation(spark, after, target)
    assert _report(moved) == _report(releases.publish_facts_and_reconciliation(spark, after, str(tmp_path / "new"))) == {
        (t, d): v for d, rows in ((day, ((1, 1, 20.0, None), (2, 1, 10.0, None), (1, 1, None, 1))),
                                  (day + 1, ((1, 1, 11.0, None), (2, 1, 10.0, None), (1, 1, None, 1))))
        for t, v in zip(releases.DATES, rows)}
    assert {r.refId for r in old.collect()} == {"A", "B", "C"}, "a table read earlier keeps its rows"


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    target, export = str(tmp_path / "out"), _export(spark, tmp_path / "in")
    with pytest.raises(LookupError):
        releases.published(spark, export, "fact_items", target)
    releases.publish_facts_and_reconciliation(spark, export, target)
    # A run that stopped after its first table.
    facts.order_fact(spark, export).limit(1).write.partitionBy("localDate").parquet(
        os.path.join(target, "snapshot-00000002", "fact_orders"))
    assert releases.published(spark, export, "fact_orders", target).count() == 3


def test_headers_travel_without_their_embedded_details(spark, sf001):
    orders = tables.orders(spark, sf001)
    light = stage(latest_versions(with_basket(orders)))
    assert "order_details" not in light.columns and light.inputFiles(), "staged by column, without the details"
    assert_same_rows(order_fact(light).toPandas(), order_fact(latest_versions(orders)).toPandas(), key=["refId"])


def test_tables_are_whole_and_in_order(spark, sf001, tmp_path):
    target = str(tmp_path)
    releases.publish_facts_and_reconciliation(spark, sf001, target)
    items = releases.published(spark, sf001, "fact_items", target)
    assert items.columns == facts.item_fact(spark, sf001).columns and len(items.columns) == 95
    keys = {"fact_orders": ("orders", lambda r: (-r.createdAt.timestamp(),)),
            "fact_items": ("items", lambda r: (-r.localDate.toordinal(), -r.localTime.timestamp(), r.refId)),
            "reconciliation": ("reconciliation", lambda r: (-r.LocalDate.toordinal(), r.RefId))}
    for name, (kind, key) in keys.items():
        table = releases.published(spark, sf001, name, target)
        shown = [key(r) for r in presentation_order(table, kind).collect()]
        assert shown == sorted(shown)
        rows = table.select("*", F.input_file_name().alias("file"), F.col("_metadata.row_index").alias("at"))
        files = {}
        for r in rows.orderBy("file", "at").collect():
            files.setdefault(r.file, []).append(key(r))
        assert len(files) > 100 and all(f == sorted(f) for f in files.values())
    plain = facts.reconcile_facts(spark, sf001)
    assert_same_rows(spark.table("reconciliation").toPandas(), plain.toPandas())
