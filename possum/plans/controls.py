"""Controls over the export: restated sales, settled payments, differing copies of order lines, and causes of anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.functions.jsonarrays import num, parse_array
from possum.operators import facts, reconcile
from possum.operators import headers as H
from possum.operators import lines as L
from possum.plans import lines as line_jobs
from possum.plans.orders import current_orders
from possum.plans.reports import money_leaks
from possum.rules import DEFAULT, Rules
from possum.session import run_location
from possum.sources import tables
from possum.sources.publish import stage


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


# --- sales as they were known --------------------------------------------------------------

def sales_restatement_history(spark: SparkSession, location: str) -> DataFrame:
    """How each UTC day's completed sales changed from one day of knowledge to the next.

    At the end of a day an order stands as its newest version synced by then. Each such standing takes back the one
    before and adds itself, and running sums over these changes give a date's figures as known on any day. Versions of
    an order are reduced to one per day before they are put in order, and changes to one per pair of dates before
    they are summed up, so neither a much re-synced order nor a busy date is sorted row by row.
    """
    done = H.payment_status_item_variant() == "COMPLETED"
    standing = F.struct(F.when(done, calendar.utc_date(F.col("order_date"))).alias("local_date"),
                        _z("total_amount").alias("amount"))
    days = tables.orders(spark, location).groupBy("order_id", calendar.utc_date(F.col("synced_at")).alias("known_on")).agg(
        F.max_by(standing, "synced_at").alias("now"))
    steps = days.withColumn("old", F.lag("now").over(Window.partitionBy("order_id").orderBy("known_on")))

    def change(date: str, orders: int, amount: Column) -> Column:
        return F.struct(F.col(date).alias("local_date"), F.lit(orders).cast("long").alias("orders"), amount.alias("amount"))

    same = F.col("now.local_date").eqNullSafe(F.col("old.local_date"))
    changes = F.when(same, F.array(change("now.local_date", 0, F.col("now.amount") - F.col("old.amount")))).otherwise(
        F.array(change("now.local_date", 1, F.col("now.amount")), change("old.local_date", -1, -F.col("old.amount"))))
    net = steps.select("known_on", F.inline(changes)).where(
        F.col("local_date").isNotNull() & ((F.col("orders") != 0) | (F.col("amount") != 0))) \
        .groupBy("local_date", "known_on").agg(F.sum("orders").alias("orders_change"), F.sum("amount").alias("amount_change"))
    so_far = Window.partitionBy("local_date").orderBy("known_on")
    return net.withColumns({"orders": F.sum("orders_change").over(so_far), "amount": F.sum("amount_change").over(so_far)})


# --- payments -------------------------------------------------------------------------------

def _settled_orders(spark: SparkSession, location: str) -> DataFrame:
    """Completed current orders with their ``payments`` (type and amount), and the amounts ``due`` and ``paid``."""
    payments = F.coalesce(F.transform(H.transactions(), lambda p: F.struct(
        p["payment_type_name"].alias("payment_type_name"), num(p["amount"]).alias("paid_amount"))), F.array())
    orders = current_orders(spark, location).where(H.payment_status_item_variant() == "COMPLETED").select(
        "order_id", "outlet_id", calendar.utc_date(F.col("order_date")).alias("localDate"),
        _z("total_amount").alias("due"), payments.alias("payments"))
    paid = F.aggregate("payments", F.lit(0.0), lambda a, p: a + F.coalesce(p["paid_amount"], F.lit(0.0)))
    return orders.withColumn("paid", paid)


def _unbalanced(rules: Rules) -> Column:
    return F.abs(F.col("paid") - F.col("due")) > rules.tolerance


def _unbalanced_rows(orders: DataFrame, rules: Rules) -> DataFrame:
    return orders.where(_unbalanced(rules)).select("order_id", "localDate", "outlet_id", "due", "paid",
                                                   F.size("payments").alias("payments"))


def unbalanced_orders(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Completed orders whose payments do not add up to the amount due, also those without any payment."""
    return _unbalanced_rows(_settled_orders(spark, location), rules)


def payment_settlement(spark: SparkSession, location: str, target: str | None = None, rules: Rules = DEFAULT) -> DataFrame:
    """All payments of completed orders per date, outlet and payment type, and the part from orders that do not balance.

    The same pass over the export writes the unbalanced orders to ``target``, a folder that does not exist yet, by default
    a new one in the shared folder.
    """
    orders = stage(_settled_orders(spark, location), "settled-orders")
    _unbalanced_rows(orders, rules).write.parquet(target or run_location(spark, "unbalanced-orders"))
    amount = _z("paid_amount")
    return orders.select("order_id", "localDate", "outlet_id", _unbalanced(rules).alias("_unbalanced"), F.inline("payments")) \
        .groupBy("localDate", "outlet_id", "payment_type_name").agg(
            F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
            F.count_if(F.col("paid_amount").isNull()).alias("bad_amounts"), F.sum(amount).alias("amount"),
            F.sum(F.when(F.col("_unbalanced"), amount).otherwise(0.0)).alias("unbalanced_amount"))


# --- embedded lines ----------------------------------------------------------------------------

def embedded_line_reconciliation(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Order lines on which the header's embedded copy and the line table disagree in presence, SKU or price.

    Both sides are reduced to the compared columns before they meet. Orders whose embedded copy cannot be read are left
    out on both sides; of elements that repeat a line id within an order, the first counts.
    """
    parsed = parse_array(F.col("order_details"), ("order_detail_id", "sku", "base_price"))
    orders = current_orders(spark, location).select("order_id", parsed.alias("_lines")).where(F.col("_lines").isNotNull())
    orders = stage(orders, "embedded-lines")
    first = F.min_by(F.struct(F.col("e.sku").alias("sku"), num(F.col("e.base_price")).alias("price")), "at")
    embedded = orders.select("order_id", F.posexplode("_lines").alias("at", "e")).where("e.order_detail_id is not null") \
        .groupBy("order_id", F.col("e.order_detail_id").alias("order_detail_id")).agg(first.alias("embedded"))
    lines = line_jobs.distinct_lines(spark, location).select(
        "order_id", "order_detail_id", F.struct(F.coalesce("modifier_product_sku", "sku").alias("sku"),
                                                F.col("base_price").alias("price")).alias("line")) \
        .join(orders.select("order_id"), "order_id", "left_semi")
    near = F.abs(F.col("embedded.price") - F.col("line.price")) <= rules.tolerance
    equal = F.col("embedded.sku").eqNullSafe(F.col("line.sku")) & F.coalesce(
        near, F.col("embedded.price").isNull() & F.col("line.price").isNull())
    kind = F.when(F.col("line").isNull(), "only_embedded").when(F.col("embedded").isNull(), "only_line").when(~equal, "differs")
    return embedded.join(lines, ["order_id", "order_detail_id"], "full").withColumn("kind", kind).where("kind is not null").select(
        "order_id", "order_detail_id", "kind", F.col("embedded.sku").alias("embedded_sku"), F.col("line.sku").alias("line_sku"),
        F.col("embedded.price").alias("embedded_price"), F.col("line.price").alias("line_price"))


# --- anomalies -----------------------------------------------------------------------------------

def anomaly_causes(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Every anomaly of the reconciliation with the known causes that apply to its order.

    Each cause is found where it arises: in the header's statuses and amounts, in lines that the item fact drops, in
    bundles that it cannot share out, or in a repeated master row. ``unexplained``: both sides exist and no cause applies.
    Headers and lines are picked and prepared once, for the item fact and for all causes.
    """
    # Nothing compared here comes from the embedded baskets, the largest column, so they stay behind.
    current = facts.stage(current_orders(spark, location).withColumn("order_details", F.lit(None).cast("string")))
    lines = facts.stage(facts.prepared_lines(tables.lines(spark, location), current, rules))
    items = facts.stage(facts.item_fact_of_prepared(current, lines, tables.master(spark, location), rules)
                        .select("refId", "localDate", "paymentStatus", "sic", "items_subTotal", "items_discount", "items_total",
                                "items_tax"))
    compared = reconcile.compared(items, facts.order_fact(current, rules), rules).where("Is_Anomaly").select(
        "RefId", "LocalDate", F.when(~F.col("has_items"), "items").when(~F.col("has_order"), "order").alias("missing_side"),
        "discount_gap")

    def differs(c: Column) -> Column:
        return F.coalesce(F.abs(c) > rules.tolerance, F.lit(False))

    def lost_null(total: Column, *parts: str) -> Column:
        return total.isNull() & F.greatest(*(differs(F.col(p)) for p in parts))

    def orders_with(rows: DataFrame, cause: str) -> DataFrame:
        return rows.select("order_id").distinct().withColumn(cause, F.lit(True))

    amounts = lines.groupBy("order_id").agg(F.sum("total_order_amount").alias("_lines"))
    header = current.join(amounts, "order_id", "left").select(
        "order_id", (H.payment_status_order_variant() != H.payment_status_item_variant()).alias("status_conflict"),
        differs(F.col("total_tax_amount")).alias("taxed"),
        (lost_null(H.subtotal(), "total_order_amount", "total_tax_amount", "total_additional_final_amount")
         | lost_null(H.discount_order_variant(rules), "total_discount_amount", "total_promotion_amount")).alias("null_amount"),
        differs(_z("_lines") - _z("total_order_amount")).alias("line_gap"))
    leaks = money_leaks(current, lines, lines, rules).select(
        "order_id", differs(F.col("dropped_modifier_amount")).alias("_dropped"),
        (differs(F.col("lost_tax")) | differs(F.col("lost_charge"))).alias("lost_header_amount"))
    parents = lines.select(F.col("order_detail_id").alias("parent_order_detail_id"))
    orphans = orders_with(lines.where("is_modifier").join(parents, "parent_order_detail_id", "left_anti"), "_orphan")
    bundles = lines.where("is_bundle")
    shared = L.bundle_components(lines, bundles).where("share is not null").select(F.col("bundle_line_id").alias("order_detail_id"))
    lost = orders_with(bundles.join(shared, "order_detail_id", "left_anti"), "lost_bundle")
    twice = tables.master(spark, location).where(F.col("country") == rules.master_country).groupBy("sic").count().where("count > 1")
    repeated = orders_with(items.join(twice, "sic", "left_semi").withColumnRenamed("refId", "order_id"), "repeated_master")
    found = compared.withColumn("order_id", F.col("RefId"))
    for causes in (header, leaks, orphans, lost, repeated):
        found = found.join(causes, "order_id", "left")
    found = found.withColumn("dropped_modifiers", F.coalesce("_dropped", F.lit(False)) | F.coalesce("_orphan", F.lit(False)))
    names = ("status_conflict", "taxed", "null_amount", "dropped_modifiers", "lost_header_amount", "lost_bundle", "repeated_master",
             "line_gap", "discount_gap")
    flags = [F.coalesce(n, F.lit(False)) for n in names]
    return found.select("RefId", "LocalDate", "missing_side", *(f.alias(n) for f, n in zip(flags, names)),
                        (F.col("missing_side").isNull() & ~F.greatest(*flags)).alias("unexplained"))
