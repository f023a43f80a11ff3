"""The three fact jobs: order fact, item fact and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.operators import facts, reconcile
from possum.plans.orders import current_orders
from possum.rules import DEFAULT, Rules
from possum.sources import publish, tables

# Columns of the order fact as reports read it; the published table keeps all 80.
ORDER_FACT_REPORT_COLUMNS = (
    "refId", "invoiceNumber", "storeId", "customerRefId", "paymentMethod1", "paymentMethod2",
    "paymentMethod3", "paymentMethod1_amount", "paymentMethod", "deliveryMethod", "createdAt",
    "localDate", "localMonth", "localWeek", "subTotal", "discount", "total", "tax", "orderStatus",
    "paymentStatus", "nettSales", "customerName", "orderType", "promoName1", "promoValue1",
    "trx_numbers", "items_qty", "food_qty")


def order_fact(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """The 80-column order fact of the current orders (not written anywhere)."""
    return facts.order_fact(current_orders(spark, location), rules)


def item_fact(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """The 95-column item fact (not written anywhere)."""
    src = tables.load_sources(spark, location)
    from possum.operators.headers import latest_versions
    return facts.item_fact(latest_versions(src.orders), src.lines, src.master, rules)


def fact_orders(spark: SparkSession, location: str, target: str | None = None,
                rules: Rules = DEFAULT) -> DataFrame:
    """Build the order fact, publish it partitioned by ``localDate``, and return it newest first.

    The returned rows are read back from the published table, so later work
    starts from the written files rather than recomputing the fact.
    """
    fact = order_fact(spark, location, rules)
    target = target or publish.default_target(spark, "fact_orders", location)
    publish.write_build(fact, target, "localDate")
    table = publish.read_published(spark, target, fact, "localDate")
    table.createOrReplaceTempView("fact_orders")
    return facts.presentation_order(table.select(*ORDER_FACT_REPORT_COLUMNS), "orders")


def fact_items(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """The item fact: one row per sold product, bundle component or bag charge."""
    return item_fact(spark, location, rules)


def reconcile_facts(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Completed orders' item-fact sums against order-fact sums per order and date."""
    return reconcile.reconcile(item_fact(spark, location, rules), order_fact(spark, location, rules), rules)


def presented_reconciliation(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """The reconciliation as it is displayed: newest date first, then by order."""
    return facts.presentation_order(reconcile_facts(spark, location, rules), "reconciliation")


def order_totals_by_date(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Order-fact subtotal, discount, total and tax per (RefId, LocalDate) of completed orders."""
    return reconcile.order_totals(order_fact(spark, location, rules))


def anomaly_summary_daily(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Matched and anomalous orders of the reconciliation per local date and payment method."""
    r = reconcile_facts(spark, location, rules)
    return r.groupBy("LocalDate", "paymentMethod1").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("Is_Anomaly"), 1)).alias("anomalies"),
        F.count(F.when(~F.col("Is_Anomaly"), 1)).alias("matched"),
        F.sum("Total_Difference").alias("total_difference"))
