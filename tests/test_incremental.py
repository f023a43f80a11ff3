"""Streaming, merge, refresh and validation jobs: batch splits, replays and restarts."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from possum.plans import extracts, facts, reference_sql
from possum.sources import publish, schemas, tables
from tests.builders import line, order, write_tables
from tests.frames import assert_same_rows, duck


def _split(spark, location, name, schema, folder, parts, seed=3):
    """Write table ``name`` split at random into ``parts`` single-file folders."""
    df = spark.read.schema(schema).parquet(tables.table_path(location, name))
    pieces = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}")
        pieces.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(sources, inbox, prefix):
    """Copy the data file of each written part into the inbox, as an exporter would drop files."""
    for i, src in enumerate(sources):
        data = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(src, data), os.path.join(inbox, f"{prefix}-{i:03d}.parquet"))


def test_version_merge_is_order_and_replay_independent(spark, sf001, tmp_path):
    rows = tables.orders(spark, sf001)
    a, b, c = rows.randomSplit([0.3, 0.3, 0.4], seed=11)
    table = extracts.version_table(spark, str(tmp_path / "versions"))
    for batch in (c, a, c, b, a):
        table.merge(batch, extracts.version_rows)
    got = extracts.state_view(table.rows()).select(*extracts.STATE_COLUMNS).toPandas()
    expected = duck(sf001).sql(reference_sql.statement("order_version_upsert")).df()
    assert_same_rows(got, expected)


def test_a_batch_rewrites_only_its_buckets(spark, sf001, tmp_path):
    root = tmp_path / "versions"
    table, rows = extracts.version_table(spark, str(root)), tables.orders(spark, sf001)
    assert table.rows().count() == 0
    assert len(table.merge(rows, extracts.version_rows)) == 64
    before = table.rows()
    count, one = before.count(), rows.select("order_id").first()[0]
    newer = rows.where(F.col("order_id") == one).withColumn("synced_at", F.lit("2030-01-01").cast("timestamp"))
    touched = table.merge(newer, extracts.version_rows, "shop", 7)
    assert len(touched) == 1 and [n for n in os.listdir(root / "snapshot-00000002") if "=" in n] == [f"bucket={touched[0]}"]
    assert table.merge(newer, extracts.version_rows, "shop", 7) == [], "a batch merged before is left out"
    # A merge that stopped leaves a folder without a record, which changes nothing.
    rows.limit(5).write.parquet(str(root / "snapshot-00000003"))
    assert table.rows().count() == count + 1 and before.count() == count
    assert table.merge(newer, extracts.version_rows, "shop", 8) == touched and table.rows().count() == count + 1
    assert table.merge(rows.limit(0), extracts.version_rows, "shop", 9) == [] and table.rows().count() == count + 1


def _export(spark, sf001, folder, moved=None, without=None):
    """Three orders of the export; ``moved`` gets a newer version two days later, ``without`` is left out."""
    rows = spark.read.schema(schemas.ORDERS).parquet(tables.table_path(sf001, "pos_orders"))
    rows = rows.where(F.col("order_date").isNotNull()).dropDuplicates(["order_id"])
    rows = rows.orderBy("order_id").limit(3).withColumns({
        "order_id": F.element_at(F.array(F.lit("A"), F.lit("B"), F.lit("C")),
                                 F.row_number().over(Window.orderBy("order_id"))),
        "order_date": F.lit("2026-03-03 05:00:00").cast("timestamp"),
        "synced_at": F.lit("2026-03-04 00:00:00").cast("timestamp")})
    newer = rows.where(F.col("order_id") == F.lit(moved)).withColumns({
        "order_date": F.lit("2026-03-05 05:00:00").cast("timestamp"),
        "synced_at": F.lit("2026-03-06 00:00:00").cast("timestamp")})
    rows = rows.unionByName(newer).where(~F.col("order_id").eqNullSafe(F.lit(without)))
    rows.write.parquet(os.path.join(folder, "pos_orders.parquet"))
    return folder


def _days(df):
    return sorted((r.refId, r.localDate.day) for r in df.collect())


def test_an_order_that_moves_leaves_its_old_date(spark, sf001, tmp_path):
    before = _export(spark, sf001, str(tmp_path / "before"))
    after = _export(spark, sf001, str(tmp_path / "after"), moved="B", without="A")
    target = str(tmp_path / "fact")
    first = facts.fact_orders(spark, before, target=target)
    assert _days(first) == [("A", 3), ("B", 3), ("C", 3)]
    assert _days(extracts.incremental_order_fact_refresh(spark, after, target=target)) == [("B", 5), ("C", 3)]
    assert _days(facts.fact_orders(spark, after, target=target)) == [("B", 5), ("C", 3)]
    report = extracts.publish_order_fact_by_date(spark, after, target=target).collect()
    assert sorted((r.localDate.day, r.rows) for r in report) == [(3, 1), (5, 1)]
    assert _days(first) == [("A", 3), ("B", 3), ("C", 3)], "a table read earlier keeps its rows"


def test_refresh_after_an_interrupted_one_reads_the_source_again(spark, sf001, tmp_path):
    target = str(tmp_path / "fact")
    facts.fact_orders(spark, _export(spark, sf001, str(tmp_path / "a")), target=target)
    # A refresh that stopped leaves files but no mark of completion.
    stopped = os.path.join(target, "build-00000002-from-2026-03-01")
    facts.order_fact(spark, str(tmp_path / "a")).write.partitionBy("localDate").parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    changed = _export(spark, sf001, str(tmp_path / "b"), without="B")
    assert _days(extracts.incremental_order_fact_refresh(spark, changed, target=target)) == [("A", 3), ("C", 3)]


def test_refresh_leaves_earlier_dates_and_equals_the_fact_after(spark, sf001, tmp_path):
    target = str(tmp_path / "fact")
    fact = facts.order_fact(spark, sf001)
    extracts.publish_order_fact_by_date(spark, sf001, target=target)
    out = extracts.incremental_order_fact_refresh(spark, sf001, target=target)
    expected = fact.where(F.col("localDate") >= F.lit("2026-03-01").cast("date")).select(
        "refId", "localDate", "total", "paymentStatus")
    assert_same_rows(out.toPandas(), expected.toPandas())
    full = publish.read_published(spark, target, fact, "localDate")
    assert full.count() == full.select("refId").distinct().count() == fact.count()


def test_publish_twice_leaves_the_table_unchanged(spark, sf001, tmp_path):
    target = str(tmp_path / "fact")
    first = extracts.publish_order_fact_by_date(spark, sf001, target=target).toPandas()
    second = extracts.publish_order_fact_by_date(spark, sf001, target=target).toPandas()
    assert_same_rows(first, second)
    fact = facts.order_fact(spark, sf001)
    assert publish.read_published(spark, target, fact, "localDate").count() == fact.count()


def test_validation_splits_every_row(spark, odd, tmp_path):
    base = str(tmp_path / "validated")
    report = {(r.table_name, r.rule): r for r in extracts.load_validate_sources(spark, odd, target=base).collect()}
    runs = os.listdir(base)
    assert len(runs) == 1
    root = os.path.join(base, runs[0])
    for name in ("pos_orders", "pos_order_lines", "product_master"):
        total = tables.read_table(spark, odd, name).count()
        clean = spark.read.parquet(os.path.join(root, "clean", name)).count()
        quarantined = spark.read.parquet(os.path.join(root, "quarantine", name)).agg(F.sum("copies")).first()[0] or 0
        assert clean + quarantined == total
        assert all(r.checked_rows == total for (t, _), r in report.items() if t == name)
    assert report[("pos_orders", "repeated_row")].bad_rows > 0


def test_validation_judges_the_sources_once(spark, tmp_path):
    orders = [order("A"), order("A"), order("B", order_details="[{")]
    lines = [line("1", "A"), line("1", "A"), line("2", "gone"), line("3", None), line("3", None), line("4", None, discounts="x")]
    where = write_tables(spark, str(tmp_path / "in"), orders, lines)
    report = extracts.load_validate_sources(spark, where, str(tmp_path / "out"))
    assert not [f for f in report.inputFiles() if f"{where}/" in f], "the counts come from the judged rows"
    assert {(r.table_name, r.rule): r.bad_rows for r in report.collect() if r.bad_rows} == {
        ("pos_orders", "bad_order_details"): 1, ("pos_orders", "repeated_row"): 1, ("pos_order_lines", "null_order_id"): 3,
        ("pos_order_lines", "orphan_line"): 1, ("pos_order_lines", "repeated_row"): 2, ("pos_order_lines", "bad_discounts"): 1}


def test_missing_declared_column_fails_the_read(spark, tmp_path):
    path = str(tmp_path)
    spark.range(3).withColumnRenamed("id", "sic").write.parquet(os.path.join(path, "product_master.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, path, "product_master")
