"""Reconciliation of item-fact sums against order-fact sums.

Both sides are aggregated per (order, date) first - partial aggregation keeps
the shuffle to one row per order per map task - and then full-outer joined on
the two keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.rules import ANOMALY, DEFAULT, MATCHED, Rules

METRICS = ("SubTotal", "Discount", "Total", "Tax")


def item_totals(fact_items: DataFrame) -> DataFrame:
    """Completed item rows summed per (RefId, LocalDate)."""
    return (fact_items.where(F.col("paymentStatus") == "COMPLETED")
            .groupBy(F.col("refId").alias("RefId"), F.col("localDate").alias("LocalDate"))
            .agg(F.sum("items_subTotal").alias("Item_SubTotal"), F.sum("items_discount").alias("Item_Discount"),
                 F.sum("items_total").alias("Item_Total"), F.sum("items_tax").alias("Item_Tax")))


def order_totals(fact_orders: DataFrame) -> DataFrame:
    """Completed order rows summed per (RefId, LocalDate), with the greatest paymentMethod1."""
    return (fact_orders.where(F.col("paymentStatus") == "COMPLETED")
            .groupBy(F.col("refId").alias("RefId"), F.col("localDate").alias("LocalDate"))
            .agg(F.max("paymentMethod1").alias("paymentMethod1"),
                 F.sum("subTotal").alias("Order_SubTotal"), F.sum("discount").alias("Order_Discount"),
                 F.sum("total").alias("Order_Total"), F.sum("tax").alias("Order_Tax")))


def _diff(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0))


def anomaly_flag(pairs: list[tuple[Column, Column]], tol: float) -> Column:
    cond = None
    for a, b in pairs:
        c = F.abs(_diff(a, b)) > tol
        cond = c if cond is None else (cond | c)
    return cond


def compared(items: DataFrame, orders: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """The columns of ``reconcile``, and whether each side exists and whether their unrounded discounts differ."""
    i, o = item_totals(items).alias("i"), order_totals(orders).alias("o")
    j = i.join(o, (F.col("i.RefId") == F.col("o.RefId")) & (F.col("i.LocalDate") == F.col("o.LocalDate")), "full")
    pairs = [(F.col(f"i.Item_{m}"), F.col(f"o.Order_{m}")) for m in ("Total", "Tax", "SubTotal", "Discount")]
    flag = anomaly_flag(pairs, rules.tolerance)
    cols = [F.when(flag, F.lit(ANOMALY)).otherwise(F.lit(MATCHED)).alias("Match_Status"),
            F.coalesce(F.col("i.RefId"), F.col("o.RefId")).alias("RefId"),
            F.coalesce(F.col("i.LocalDate"), F.col("o.LocalDate")).alias("LocalDate"),
            F.col("o.paymentMethod1").alias("paymentMethod1")]
    for m in METRICS:
        a, b = F.col(f"i.Item_{m}"), F.col(f"o.Order_{m}")
        cols += [F.round(a, 2).alias(f"Item_{m}"), F.round(b, 2).alias(f"Order_{m}"),
                 F.round(_diff(a, b), 2).alias(f"{m}_Difference")]
    return j.select(*cols, flag.alias("Is_Anomaly"), F.col("i.RefId").isNotNull().alias("has_items"),
                    F.col("o.RefId").isNotNull().alias("has_order"),
                    anomaly_flag([pairs[-1]], rules.tolerance).alias("discount_gap"))


def reconcile(items: DataFrame, orders: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """The 17-column reconciliation: status, keys, and per metric item, order and difference.

    Differences are item minus order with NULL read as 0; an anomaly is any
    unrounded absolute difference above the tolerance. Displayed values are
    rounded to 2 places and a missing side stays NULL. NULL keys never match.
    """
    return compared(items, orders, rules).drop("has_items", "has_order", "discount_gap")
