"""Results do not depend on the session time zone, the partition count or the input order."""

from possum.plans import facts, orders
from tests.frames import assert_same_rows


def test_calendar_keys_ignore_the_session_time_zone(spark, sf001):
    utc = orders.calendar_keys(spark, sf001).toPandas()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        jakarta = orders.calendar_keys(spark, sf001).select("order_id", "localTime", "localDate", "localMonth",
                                                            "localWeek").toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(jakarta, utc[["order_id", "localTime", "localDate", "localMonth", "localWeek"]])


def test_item_fact_ignores_partition_count_and_input_order(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from possum.sources import schemas, tables
    base = facts.fact_items(spark, sf001).toPandas()
    shuffled = str(tmp_path)
    for name, schema in (("pos_orders", schemas.ORDERS), ("pos_order_lines", schemas.ORDER_LINES),
                         ("product_master", schemas.PRODUCT_MASTER)):
        (spark.read.schema(schema).parquet(tables.table_path(sf001, name)).orderBy(F.rand(5)).repartition(5)
         .write.parquet(tables.table_path(shuffled, name)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = facts.fact_items(spark, shuffled).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(other, base)
