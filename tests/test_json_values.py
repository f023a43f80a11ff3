"""JSON columns are read strictly. The damaged texts are made up for the test."""

from pyspark.sql import functions as F

from possum.functions import jsonarrays
from possum.plans import orders, reports
from tests.builders import line, order, write_tables

MALFORMED = ['[{"a":1}] x', "[]]", "[{'a':1}]", '[{"a":1}', "{}", "", "x"]


def test_only_whole_arrays_count(spark):
    rows = spark.createDataFrame([(t,) for t in [*MALFORMED, "[]", ' [{"a":1}, 2] ']], "t string")
    found = [r[0] for r in rows.select(jsonarrays.elements(F.col("t"))).collect()]
    assert found == [None] * len(MALFORMED) + [[], ['{"a":1}', "2"]]


def test_only_json_numbers_count(spark):
    texts = ["12d", "1f", "NaN", "Infinity", "x", "", None, "12.5", "-3", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(jsonarrays.num(F.col("t"))).collect()] == [None] * 7 + [12.5, -3.0, 1000.0]


def test_malformed_columns_in_jobs(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [order(f"o{k}", order_details=t) for k, t in enumerate(MALFORMED)],
                          [line("l", "o0")])
    report = {r.column_name: r for r in reports.json_quality_report(spark, folder).collect() if r.malformed}
    assert report["order_details"].malformed == len(MALFORMED)
    assert orders.explode_order_details(spark, folder).count() == 0
