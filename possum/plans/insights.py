"""What lies behind the sales figures: revenue per product, the effect of promotions, changes between months, unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.operators import headers as H
from possum.operators.joins import join_null_safe
from possum.plans import lines as line_jobs
from possum.plans.orders import current_orders
from possum.plans.reports import daily_outlet_sales, lines_of_current
from possum.rules import DEFAULT, Rules
from possum.sources.publish import stage


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _month() -> Column:
    return calendar.month_key(calendar.utc_date(F.col("order_date")))


# --- revenue per product -----------------------------------------------------------------------

def product_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The money that completed orders brought in, shared out to their products per outlet and month.

    An order's amount goes to its lines by their own amounts, or evenly where they have none. Modifiers and bundle
    components count towards the line they belong to; an order without lines counts towards no product. Lines are summed
    up per order and product before they meet the order, so each order reaches the report with one row per product.
    """
    lines = stage(line_jobs.distinct_lines(spark, location).select(
        "order_id", "order_detail_id", "parent_order_detail_id", "sku",
        F.greatest(_z("total_order_amount"), F.lit(0.0)).alias("weight")), "weighted-lines")
    parents = lines.select("order_id", F.col("order_detail_id").alias("parent_order_detail_id"),
                           F.struct(F.col("sku").alias("sku")).alias("parent"))
    product = F.when(F.col("parent").isNotNull(), F.col("parent.sku")).otherwise(F.col("sku"))
    sold = lines.join(parents, ["order_id", "parent_order_detail_id"], "left").groupBy("order_id", product.alias("sku")).agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("lines"))
    whole = lines.groupBy("order_id").agg(F.sum("weight").alias("all_weight"), F.count(F.lit(1)).alias("all_lines"))
    orders = current_orders(spark, location).where(H.payment_status_item_variant() == "COMPLETED").select(
        "order_id", "outlet_id", _month().alias("localMonth"), _z("total_amount").alias("amount"))
    share = F.when(F.col("all_lines").isNull(), 1.0).when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")) \
        .otherwise(F.col("lines") / F.col("all_lines"))
    return orders.join(whole, "order_id", "left").join(sold, "order_id", "left").groupBy("outlet_id", "localMonth", "sku").agg(
        F.count(F.lit(1)).alias("orders"), F.round(F.sum(F.col("amount") * share), 2).alias("revenue"))


# --- promotions --------------------------------------------------------------------------------

def promotion_effect(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Per promotion or discount: how much larger its orders are than comparable plain orders, and what it cost.

    Comparable are completed orders without any promotion of the same outlet, order type and month. All orders of such a
    group share one expectation, so both sides are summed up per group first and only these sums are joined.
    """
    group = ["outlet_id", "orderType", "localMonth"]
    entries = H.adjustment_entries(H.adjustments_of("discounts"), H.adjustments_of("promotions"))
    orders = stage(current_orders(spark, location).where(
        (H.payment_status_order_variant() == "COMPLETED") & F.col("total_order_amount").isNotNull()).select(
        "outlet_id", H.order_type_order_variant(rules).alias("orderType"), _month().alias("localMonth"),
        F.col("total_order_amount").alias("amount"), entries.alias("entries")), "order-promotions")
    plain = orders.where(F.size("entries") == 0).groupBy(*group).agg(F.avg("amount").alias("usual"))

    def cost(name: Column) -> Column:
        own = F.filter("entries", lambda e: e["name"].eqNullSafe(name))
        return F.aggregate(own, F.lit(0.0), lambda a, e: a + e["amount"])

    names = F.array_distinct(F.transform("entries", lambda e: e["name"]))
    used = orders.select(*group, "amount", F.inline(F.transform(names, lambda n: F.struct(n.alias("name"), cost(n).alias("cost"))))) \
        .groupBy(*group, "name").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.sum("cost").alias("cost"))
    both = join_null_safe(used, plain, group, "left")

    def compared(c: Column) -> Column:
        return F.sum(F.when(F.col("usual").isNotNull(), c))

    n, amount, expected = compared(F.col("n")), compared(F.col("amount")), compared(F.col("n") * F.col("usual"))
    return both.groupBy("name").agg(
        F.sum("n").alias("orders"), F.coalesce(n, F.lit(0).cast("long")).alias("compared"),
        F.round(amount / n, 2).alias("avg_amount"), F.round(expected / n, 2).alias("expected_amount"),
        F.round(amount - expected, 2).alias("extra_amount"), F.round(compared(F.col("cost")), 2).alias("cost"))


# --- changes between months --------------------------------------------------------------------

def sales_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    """Each outlet's change in product sales against the month before, split by cause.

    The causes are new products, dropped products, units sold (at the old price), and price. Every month's figures are
    also counted as the next month's past, so a month meets its predecessor in one grouping, without a join.
    """
    month = F.year("localDate") * 12 + F.month("localDate") - 1
    sales = stage(lines_of_current(spark, location).groupBy("outlet_id", "sku", month.alias("month")).agg(
        F.sum(_z("quantity")).alias("units"),
        F.sum(_z("total_order_amount") - F.col("disc_promo_amount_total")).alias("amount")), "monthly-sales")
    first, last = sales.agg(F.min("month"), F.max("month")).first()
    figures = F.struct("units", "amount")
    sides = sales.select("outlet_id", "sku", F.inline(F.array(
        F.struct(F.col("month"), figures.alias("now"), F.lit(None).cast("struct<units:double,amount:double>").alias("old")),
        F.struct((F.col("month") + 1).alias("month"), F.lit(None).cast("struct<units:double,amount:double>").alias("now"),
                 figures.alias("old")))))
    both = sides.where((F.col("month") > F.lit(first)) & (F.col("month") <= F.lit(last))).groupBy("outlet_id", "month", "sku").agg(
        *(F.sum(f"{side}.{c}").alias(f"{side}_{c}") for side in ("now", "old") for c in ("units", "amount")))
    new, dropped = F.col("old_amount").isNull(), F.col("now_amount").isNull()
    change = _z("now_amount") - _z("old_amount")
    by_units = F.when(F.col("old_units") == 0, 0.0).otherwise(
        (F.col("now_units") - F.col("old_units")) * F.col("old_amount") / F.col("old_units"))

    def total(c: Column) -> Column:
        return F.round(F.sum(c), 2)

    return both.groupBy("outlet_id", "month").agg(
        total(_z("old_amount")).alias("amount_before"), total(_z("now_amount")).alias("amount_now"),
        total(F.when(new, change).otherwise(0.0)).alias("new_products"),
        total(F.when(dropped, change).otherwise(0.0)).alias("dropped_products"),
        total(F.when(new | dropped, 0.0).otherwise(by_units)).alias("units_effect"),
        total(F.when(new | dropped, 0.0).otherwise(change - by_units)).alias("price_effect")).select(
        "outlet_id", F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("localMonth"),
        "amount_before", "amount_now", "new_products", "dropped_products", "units_effect", "price_effect")


# --- unusual days ------------------------------------------------------------------------------

def _median(values: Column) -> Column:
    """The middle value, or the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_sales_days(spark: SparkSession, location: str, weeks: int = 8, factor: float = 6.0, least: int = 4,
                       rules: Rules = DEFAULT) -> DataFrame:
    """Days on which an outlet's sales are far from those of the same weekday in the ``weeks`` before.

    ``unusual``: further from their median than ``factor`` times the median distance from it. Days without orders count
    with sales of 0, so a closed outlet or a missing export shows. A day needs ``least`` earlier ones to be judged.
    """
    sales = stage(daily_outlet_sales(spark, location, rules).where(F.col("storeId").isNotNull()).select(
        "storeId", "localDate", _z("total").alias("sales")), "outlet-days")
    last = sales.agg(F.max("localDate")).first()[0]
    days = sales.groupBy("storeId").agg(F.min("localDate").alias("first")).select(
        "storeId", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("localDate"))
    # An outlet's days have no gaps, so the rows before one of the same weekday are the weeks before.
    before = Window.partitionBy("storeId", F.weekday("localDate")).orderBy("localDate").rowsBetween(-weeks, -1)
    past = days.join(sales, ["storeId", "localDate"], "left").fillna(0.0, ["sales"]).withColumn(
        "past", F.collect_list("sales").over(before)).where(F.size("past") >= least).withColumn("expected", _median(F.col("past")))
    distance = _median(F.transform("past", lambda x: F.abs(x - F.col("expected"))))
    return past.withColumn("usual_distance", distance).select(
        "storeId", "localDate", "sales", "expected", "usual_distance",
        (F.abs(F.col("sales") - F.col("expected")) > factor * F.col("usual_distance")).alias("unusual"))
