"""Sales tax of sold items: what was charged, and what discounts and bag charges contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.operators import facts
from possum.operators import headers as H
from possum.operators import lines as L
from possum.plans import lines as line_jobs
from possum.plans.orders import current_orders
from possum.rules import DEFAULT, Rules


def _bags(items: DataFrame, rules: Rules) -> DataFrame:
    return L.charge_rows(items, rules).select("order_id", F.col("subtotal").alias("charge"), "tax_percentage", "tax_amount_include")


def bag_taxes(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """The tax contained in each current order's bag charge, at the highest rate among its sold items.

    The item fact works this amount out but has no column for it. It is part of the charge, not added to it.
    """
    items = facts.base_items(line_jobs.prepared_lines(spark, location, rules), rules)
    return _bags(items, rules).join(current_orders(spark, location).select("order_id"), "order_id", "left_semi")


def monthly_tax_report(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Amount, tax, discount and bag charge of completed orders per outlet, month and tax rate, with the tax that they contain.

    An order's bag charge counts at its highest rate. Items and charges are summed up per order and rate before they
    meet the headers.
    """
    items = facts.stage(facts.base_items(line_jobs.prepared_lines(spark, location, rules), rules).select(
        "order_id", "tax_percentage", "total_order_amount", "tax_amount", "disc_promo_amount_total", "additional_charge"))
    discount = F.col("disc_promo_amount_total")
    sold = items.groupBy("order_id", "tax_percentage").agg(
        F.sum("total_order_amount").alias("amount"), F.sum("tax_amount").alias("tax"), F.sum(discount).alias("discount"),
        F.sum(L.embedded_tax(discount, F.col("tax_percentage"))).alias("tax_in_discounts"))
    bags = _bags(items, rules).withColumnRenamed("tax_amount_include", "tax_in_charge")
    orders = current_orders(spark, location).where(H.payment_status_item_variant() == "COMPLETED").select(
        "order_id", "outlet_id", calendar.month_key(calendar.utc_date(F.col("order_date"))).alias("localMonth"))
    sums = ("amount", "tax", "discount", "tax_in_discounts", "charge", "tax_in_charge")
    return sold.unionByName(bags, allowMissingColumns=True).join(orders, "order_id") \
        .groupBy("outlet_id", "localMonth", "tax_percentage").agg(
            *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums))
