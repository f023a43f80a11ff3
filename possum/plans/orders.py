"""Order-header jobs: each reads the export at ``location`` and returns a DataFrame.

All of them start from the current version of every order (latest
``synced_at``), then project per-order columns, so the only shuffle is the
version pick on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.jsonarrays import num, slot
from possum.operators import headers as H
from possum.rules import DEFAULT, Rules
from possum.sources import tables


def current_orders(spark: SparkSession, location: str) -> DataFrame:
    """The latest version of every order of the export at ``location``."""
    return H.latest_versions(tables.orders(spark, location))


def classify_payment(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Primary payment method (marketplaces first) and the reporting payment method."""
    o = H.with_parsed_json(current_orders(spark, location), "transactions")
    primary = H.payment_method_primary(slot(F.col("_transactions"), 1, "payment_type_name"), rules)
    return o.select("order_id", primary.alias("paymentMethod1"),
                    H.payment_method_reporting(primary, rules).alias("paymentMethod"))


def classify_fulfilment(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Delivery method and the order-type label as the order fact and the item fact derive it."""
    return current_orders(spark, location).select(
        "order_id", H.delivery_method().alias("deliveryMethod"),
        H.order_type_order_variant(rules).alias("orderType_order"),
        H.order_type_item_variant(rules).alias("orderType_item"))


def normalize_status(spark: SparkSession, location: str) -> DataFrame:
    """Upper-cased order status and both completed-or-cancelled payment statuses."""
    return current_orders(spark, location).select(
        "order_id", H.order_status().alias("orderStatus"),
        H.payment_status_order_variant().alias("paymentStatus_order"),
        H.payment_status_item_variant().alias("paymentStatus_item"))


def order_financials(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Subtotal, discount, total and tax in the order-fact and item-fact variants."""
    o = H.with_parsed_json(current_orders(spark, location), "discounts", "promotions")
    g = H.adjustment_total(H.adjustment_entries(F.col("_discounts"), F.col("_promotions")))
    return o.select(
        "order_id", H.subtotal().alias("subTotal"),
        H.discount_order_variant(rules).alias("discount_order"),
        H.total_order_variant(rules).alias("total_order"),
        H.discount_item_variant(g, rules).alias("discount_item"),
        H.total_item_variant(g, rules).alias("total_item"),
        F.col("total_tax_amount").alias("tax"))


def calendar_keys(spark: SparkSession, location: str) -> DataFrame:
    """UTC timestamp, wall-clock time, date, month and ISO year-week of each order."""
    return current_orders(spark, location).select(
        "order_id", *[c.alias(n) for n, c in H.calendar_columns().items()])


def payment_slots(spark: SparkSession, location: str) -> DataFrame:
    """The first three payments as name and amount slots, first transaction id and first line id."""
    o = H.with_parsed_json(current_orders(spark, location), "transactions", "order_details")
    tx = F.col("_transactions")
    return o.select(
        "order_id",
        slot(tx, 1, "payment_type_name").alias("paymentMethod1_name"),
        slot(tx, 2, "payment_type_name").alias("paymentMethod2"),
        slot(tx, 3, "payment_type_name").alias("paymentMethod3"),
        *[num(slot(tx, k, "amount")).alias(f"paymentMethod{k}_amount") for k in (1, 2, 3)],
        slot(tx, 1, "transaction_id").alias("trx_numbers"),
        slot(F.col("_order_details"), 1, "order_detail_id").alias("orderNumber"))


def discount_slots(spark: SparkSession, location: str) -> DataFrame:
    """The first three header discounts as name and value slots (promotions are not read)."""
    o = H.with_parsed_json(current_orders(spark, location), "discounts")
    ds = F.col("_discounts")
    return o.select("order_id",
                    *[slot(ds, k, "discount_name").alias(f"promoName{k}") for k in (1, 2, 3)],
                    *[num(slot(ds, k, "discount_amount")).alias(f"promoValue{k}") for k in (1, 2, 3)])


def basket_counts(spark: SparkSession, location: str) -> DataFrame:
    """Embedded basket entries and food entries per order (NULL when the basket is unreadable)."""
    o = H.with_parsed_json(current_orders(spark, location), "order_details")
    b = H.basket_count_columns(F.col("_order_details"))
    return o.select("order_id", b["items_qty"].alias("items_qty"), b["food_qty"].alias("food_qty"))


def explode_order_details(spark: SparkSession, location: str) -> DataFrame:
    """One row per embedded order-details element, numbered from 1."""
    return H.explode_order_details(current_orders(spark, location))


def explode_adjustments(spark: SparkSession, location: str) -> DataFrame:
    """One numbered row per header discount, then per promotion, with a unified name and amount."""
    return H.explode_adjustments(current_orders(spark, location))


def pivot_promo_slots(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """First three adjustments as slots, the total of all, and the marketplace flag."""
    return H.pivot_promo_slots(current_orders(spark, location), rules)
