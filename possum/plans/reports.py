"""Reporting jobs over the order fact, the current orders and the distinct lines.

Every report aggregates before it joins wherever it can: group sizes after
aggregation are bounded by outlets, dates, SKUs or names, never by rows, so
windows and joins after the aggregation handle small tables only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.functions.jsonarrays import element_schema, num
from possum.functions.jsonarrays import elements as json_elements
from possum.operators import headers as H
from possum.operators import lines as L
from possum.operators.joins import join_null_safe
from possum.operators.percentiles import nearest_rank_percentiles
from possum.plans import lines as line_jobs
from possum.plans.facts import order_fact
from possum.plans.orders import current_orders
from possum.rules import ANOMALY, DEFAULT, MATCHED, Rules
from possum.sources import tables


def _completed_fact(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    return order_fact(spark, location, rules).where(F.col("paymentStatus") == "COMPLETED")


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


# --- header against lines -----------------------------------------------------------

def header_line_reconciliation(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Completed orders' header amount and discount against sums over their lines."""
    cur = current_orders(spark, location)
    orders = (cur.where(H.payment_status_order_variant() == "COMPLETED")
              .select("order_id", F.col("total_order_amount").alias("Order_Amount"),
                      (_z(F.col("total_discount_amount")) + _z(F.col("total_promotion_amount"))).alias("Order_Discount")))
    cancelled = cur.where(H.payment_status_order_variant() == "CANCELLED").select("order_id")
    lines = L.with_line_adjustments(line_jobs.distinct_lines(spark, location)).join(cancelled, "order_id", "left_anti")
    items = lines.groupBy("order_id").agg(F.sum("total_order_amount").alias("Item_Amount"),
                                          F.sum("disc_promo_amount_total").alias("Item_Discount"))
    j = items.join(orders, "order_id", "full")
    amount_diff = _z(F.col("Item_Amount")) - _z(F.col("Order_Amount"))
    discount_diff = _z(F.col("Item_Discount")) - _z(F.col("Order_Discount"))
    flag = (F.abs(amount_diff) > rules.tolerance) | (F.abs(discount_diff) > rules.tolerance)
    return j.select(
        "order_id", F.when(flag, F.lit(ANOMALY)).otherwise(F.lit(MATCHED)).alias("Match_Status"),
        F.round("Item_Amount", 2).alias("Item_Amount"), F.round("Order_Amount", 2).alias("Order_Amount"),
        F.round(amount_diff, 2).alias("Amount_Difference"),
        F.round("Item_Discount", 2).alias("Item_Discount"), F.round("Order_Discount", 2).alias("Order_Discount"),
        F.round(discount_diff, 2).alias("Discount_Difference"), flag.alias("Is_Anomaly"))


# --- order-fact reports ------------------------------------------------------------------

def daily_outlet_sales(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Completed orders, gross, discount, total and tax per outlet and local date."""
    return _completed_fact(spark, location, rules).groupBy("storeId", "localDate").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("subTotal").alias("gross"), F.sum("discount").alias("discount"),
        F.sum("total").alias("total"), F.sum("tax").alias("tax"), F.avg("total").alias("avg_total"))


def top_outlets_daily(spark: SparkSession, location: str, rules: Rules = DEFAULT, top: int = 3) -> DataFrame:
    """The best-selling outlets of each local date by completed total; ties share a rank."""
    d = daily_outlet_sales(spark, location, rules).where(F.col("storeId").isNotNull() & F.col("total").isNotNull())
    r = d.withColumn("rank", F.rank().over(Window.partitionBy("localDate").orderBy(F.col("total").desc())))
    return r.where(F.col("rank") <= top).select("localDate", "storeId", "total", "orders",
                                                F.col("rank").cast("int").alias("rank"))


def payment_method_mix(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Completed order count and value per local month and payment method, with the month share."""
    g = _completed_fact(spark, location, rules).groupBy("localMonth", "paymentMethod").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total"))
    return g.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("localMonth")))


def channel_weekly_mix(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Orders and value per ISO week, order type, delivery method and payment status."""
    return order_fact(spark, location, rules).groupBy("localWeek", "orderType", "deliveryMethod", "paymentStatus") \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total"))


def hourly_sales_profile(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Completed orders and value per outlet, ISO weekday and UTC hour, with the days seen."""
    f = _completed_fact(spark, location, rules).where(F.col("createdAt").isNotNull())
    f = f.withColumns({"weekday": calendar.iso_weekday(F.col("localDate")).cast("int"),
                       "hour": calendar.utc_hour(F.col("createdAt")).cast("int")})
    return f.groupBy("storeId", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total"),
        F.countDistinct("localDate").alias("days"))


def food_attach_by_outlet(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Share of embedded basket entries that are food, per outlet and month."""
    g = _completed_fact(spark, location, rules).groupBy("storeId", "localMonth").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("food_qty") > 0, 1)).alias("orders_with_food"),
        F.sum("items_qty").alias("entries"), F.sum("food_qty").alias("food_entries"))
    return g.withColumn("food_share", F.try_divide(F.col("food_entries").cast("double"), F.col("entries")))


def customer_summary(spark: SparkSession, location: str, as_of: str = "2026-04-01",
                     rules: Rules = DEFAULT) -> DataFrame:
    """Recency, frequency and spend of each known customer over completed orders."""
    f = _completed_fact(spark, location, rules).where(F.col("customerRefId").isNotNull())
    g = f.groupBy("customerRefId").agg(
        F.count(F.lit(1)).alias("orders"), F.min("createdAt").alias("first_order"),
        F.max("createdAt").alias("last_order"), F.sum("total").alias("spend"),
        F.countDistinct("storeId").alias("outlets"))
    return g.withColumn("recency_days", F.datediff(F.lit(dt.date.fromisoformat(as_of)),
                                                   calendar.utc_date(F.col("last_order"))).cast("int"))


def _month_index(month_key: Column) -> Column:
    return F.substring(month_key, 1, 4).cast("int") * 12 + F.substring(month_key, 6, 2).cast("int")


def monthly_customer_cohorts(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Customers by month of first completed order, and how many are active in each later month."""
    f = _completed_fact(spark, location, rules).where(
        F.col("customerRefId").isNotNull() & F.col("createdAt").isNotNull())
    active = f.select("customerRefId", "localMonth").distinct()
    cohort = active.groupBy("customerRefId").agg(F.min("localMonth").alias("cohort"))
    j = active.join(cohort, "customerRefId")
    per = j.groupBy("cohort", (_month_index(F.col("localMonth")) - _month_index(F.col("cohort")))
                    .cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("active"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per.join(sizes, "cohort").select("cohort", "months_after", "active", "cohort_size",
                                            (F.col("active") / F.col("cohort_size")).alias("retention"))


# --- current-order reports -----------------------------------------------------------------

def cancel_refund_rate(spark: SparkSession, location: str) -> DataFrame:
    """Cancelled and refunded shares of current orders per outlet and month."""
    cur = current_orders(spark, location).withColumn(
        "localMonth", calendar.month_key(calendar.utc_date(F.col("order_date"))))
    cancelled = F.coalesce(F.lower(F.col("status")) == "cancelled", F.lit(False))
    refunded = F.coalesce(F.upper(F.col("payment_status")) == "REFUNDED", F.lit(False)) & ~cancelled
    g = cur.groupBy("outlet_id", "localMonth").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(cancelled, 1)).alias("cancelled"),
        F.count(F.when(refunded, 1)).alias("refunded"))
    return g.withColumns({"cancel_rate": F.col("cancelled") / F.col("orders"),
                          "refund_rate": F.col("refunded") / F.col("orders")})


def fulfilment_time_stats(spark: SparkSession, location: str) -> DataFrame:
    """Exact preparation-time statistics (placed to closed) per outlet and order type.

    Percentiles are nearest-rank over the exact durations, found through
    per-minute, then per-second, then per-microsecond counts inside the target
    buckets, so a busy outlet is never sorted in one task.
    """
    cur = current_orders(spark, location).where(
        (H.payment_status_order_variant() == "COMPLETED") & F.col("order_date").isNotNull()
        & F.col("closed_date").isNotNull())
    micros = F.unix_micros("closed_date") - F.unix_micros("order_date")
    m = cur.select("outlet_id", "order_type", micros.alias("micros"),
                   (micros / F.lit(60_000_000.0)).alias("minutes"))
    stats = m.groupBy("outlet_id", "order_type").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes"))
    pct = nearest_rank_percentiles(m, ["outlet_id", "order_type"], "micros", {"p50": 0.5, "p90": 0.9},
                                   levels=[F.floor(F.col("micros") / 60_000_000), F.floor(F.col("micros") / 1_000_000)])
    return join_null_safe(stats, pct, ["outlet_id", "order_type"], "left").select(
        "outlet_id", "order_type", "orders", "mean_minutes",
        (F.col("p50") / F.lit(60_000_000.0)).alias("p50_minutes"),
        (F.col("p90") / F.lit(60_000_000.0)).alias("p90_minutes"), "max_minutes")


def basket_size_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Current orders by number of product and bundle lines, per channel."""
    per_order = (line_jobs.distinct_lines(spark, location).where(F.col("product_modifier_id").isNull())
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_lines")))
    cur = current_orders(spark, location).select("order_id", "channel").join(per_order, "order_id", "left")
    g = cur.groupBy("channel", F.coalesce(F.col("basket_lines"), F.lit(0)).cast("bigint").alias("basket_lines")) \
        .agg(F.count(F.lit(1)).alias("orders"))
    return g.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("channel")))


def promo_cost_by_name(spark: SparkSession, location: str) -> DataFrame:
    """Uses, orders and amount of each header discount and promotion per month of completed orders."""
    cur = current_orders(spark, location)
    completed = cur.where(H.payment_status_order_variant() == "COMPLETED").withColumn(
        "localMonth", calendar.month_key(calendar.utc_date(F.col("order_date"))))
    adj = H.explode_adjustments(completed).join(completed.select("order_id", "localMonth"), "order_id")
    return adj.groupBy("localMonth", "kind", "name").agg(
        F.count(F.lit(1)).alias("uses"), F.countDistinct("order_id").alias("orders"), F.sum("amount").alias("amount"))


# --- export health ---------------------------------------------------------------------------

def sync_lag_report(spark: SparkSession, location: str) -> DataFrame:
    """How late order rows reach the export per outlet: rows, rows over a day late, max and median lag."""
    o = tables.orders(spark, location).where(F.col("order_date").isNotNull())
    lag = F.floor((F.unix_micros("synced_at") - F.unix_micros(F.coalesce("closed_date", "order_date")))
                  / F.lit(60_000_000.0)).cast("bigint")
    o = o.select("outlet_id", lag.alias("lag"))
    stats = o.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count(F.when(F.col("lag") > 1440, 1)).alias("late_rows"),
                                       F.max("lag").alias("max_lag_minutes"))
    med = nearest_rank_percentiles(o, ["outlet_id"], "lag", {"median_lag_minutes": 0.5},
                                   levels=[F.floor(F.col("lag") / 1440), F.floor(F.col("lag") / 60)])
    return join_null_safe(stats, med, ["outlet_id"], "left").select(
        "outlet_id", "rows", "late_rows", "max_lag_minutes",
        F.col("median_lag_minutes").cast("bigint").alias("median_lag_minutes"))


def duplicate_rows_report(spark: SparkSession, location: str) -> DataFrame:
    """Exact repeated rows and repeated keys of the order and line tables."""
    def one(name: str, key: str) -> DataFrame:
        t = tables.read_table(spark, location, name)
        copies = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
        return per_key.agg(
            F.sum("_rows").alias("rows"), F.sum("_versions").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"), F.count(F.when(F.col("_versions") > 1, 1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                 "distinct_keys", "repeated_keys")
    return one("pos_orders", "order_id").unionByName(one("pos_order_lines", "order_detail_id"))


def orphan_report(spark: SparkSession, location: str) -> DataFrame:
    """Orders without lines and lines without an order, with their amounts."""
    lines = line_jobs.distinct_lines(spark, location)
    line_orders = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                                F.sum("total_order_amount").alias("amount"))
    cur = current_orders(spark, location).select("order_id", F.col("total_order_amount").alias("amount"))
    no_lines = cur.join(line_orders.select("order_id"), "order_id", "left_anti").select(
        F.lit("order_without_lines").alias("kind"), "order_id", F.lit(0).cast("bigint").alias("lines"), "amount")
    no_order = line_orders.join(cur.select("order_id"), "order_id", "left_anti").select(
        F.lit("lines_without_order").alias("kind"), "order_id", "lines", "amount")
    return no_lines.unionByName(no_order)


_AMOUNT_KEYS = ("amount", "discount_amount", "promotion_amount")


def _json_column_metrics(c: str) -> list[Column]:
    col = F.col(c)
    elements = json_elements(col)
    amounts = element_schema(_AMOUNT_KEYS)

    def is_bad(e: Column) -> Column:
        keys, fields = F.json_object_keys(e), F.from_json(e, amounts)
        cond = None
        for k in _AMOUNT_KEYS:
            one = F.coalesce(F.array_contains(keys, k), F.lit(False)) & num(fields[k]).isNull()
            cond = one if cond is None else cond | one
        return cond

    bad = F.filter(elements, is_bad)
    return [F.count(F.when(col.isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(col == "[]", 1)).alias(f"{c}__empty"),
            F.count(F.when(col.isNotNull() & elements.isNull(), 1)).alias(f"{c}__malformed"),
            F.coalesce(F.sum(F.size(F.coalesce(elements, F.array()))), F.lit(0)).cast("bigint").alias(f"{c}__elements"),
            F.coalesce(F.sum(F.size(F.coalesce(bad, F.array()))), F.lit(0)).cast("bigint").alias(f"{c}__bad")]


def json_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Null, empty, malformed and bad-amount counts of every JSON column (one scan per table)."""
    out = None
    for name, cols in (("pos_orders", ("order_details", "transactions", "discounts", "promotions")),
                       ("pos_order_lines", ("discounts", "promotions"))):
        t = tables.read_table(spark, location, name)
        metrics = t.agg(*[m for c in cols for m in _json_column_metrics(c)])
        stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__empty`, `{c}__malformed`, `{c}__elements`, `{c}__bad`"
                          for c in cols)
        rows = metrics.selectExpr(
            f"stack({len(cols)}, {stack}) as (column_name, nulls, empty, malformed, elements, bad_amounts)")
        rows = rows.select(F.lit(name).alias("table_name"), "column_name", "nulls", "empty", "malformed",
                           "elements", "bad_amounts")
        out = rows if out is None else out.unionByName(rows)
    return out


# --- line reports ---------------------------------------------------------------------------

def lines_of_current(spark: SparkSession, location: str, exclude_cancelled: bool = True) -> DataFrame:
    """Distinct product and bundle lines joined to their current order (orphans left out)."""
    cur = current_orders(spark, location).select(
        "order_id", "outlet_id", H.payment_status_item_variant().alias("paymentStatus_item"),
        calendar.utc_date(F.col("order_date")).alias("localDate"))
    cur = cur.withColumn("localMonth", calendar.month_key(F.col("localDate")))
    lines = L.with_line_adjustments(line_jobs.distinct_lines(spark, location)).where(
        F.col("product_modifier_id").isNull())
    j = lines.join(cur, "order_id")
    return j.where(F.col("paymentStatus_item") != "CANCELLED") if exclude_cancelled else j


def product_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Units, amount and promotions per SKU and order date for products and bundles of live orders."""
    return lines_of_current(spark, location).groupBy("sku", "localDate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_order_amount").alias("amount"), F.sum("disc_promo_amount_total").alias("promo"))


def top_products_per_outlet_month(spark: SparkSession, location: str, top: int = 5) -> DataFrame:
    """The SKUs with most units per outlet and month of completed orders, ties broken by SKU."""
    g = (lines_of_current(spark, location).where(F.col("sku").isNotNull())
         .groupBy("outlet_id", "localMonth", "sku")
         .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"), F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("outlet_id", "localMonth").orderBy(F.col("units").desc(), F.col("sku"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top) \
        .select("outlet_id", "localMonth", "rank", "sku", "units", "lines")


def category_sales(spark: SparkSession, location: str, country: str = "ID") -> DataFrame:
    """Product sales per master category and month; duplicate master rows count in both."""
    looked = line_jobs.lookup_product_master(spark, location, country)
    lines = line_jobs.distinct_lines(spark, location).select("order_detail_id", "order_id", "total_order_amount")
    cur = current_orders(spark, location).where(H.payment_status_item_variant() != "CANCELLED").select(
        "order_id", calendar.month_key(calendar.utc_date(F.col("order_date"))).alias("localMonth"))
    j = looked.join(lines, "order_detail_id").join(cur, "order_id")
    return j.groupBy("sic_category_1", "localMonth").agg(F.count(F.lit(1)).alias("lines"),
                                                        F.sum("total_order_amount").alias("amount"))


def modifier_attach_rate(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Per product SKU: how often plain product lines carry modifiers and what the modifiers add."""
    roled = L.with_roles(line_jobs.distinct_lines(spark, location), rules)
    mods = roled.where("is_modifier").groupBy(F.col("parent_order_detail_id").alias("_parent")).agg(
        F.count(F.lit(1)).alias("_mods"), F.sum("total_order_amount").alias("_mod_amount"))
    p = roled.where("is_product").join(mods, F.col("order_detail_id") == F.col("_parent"), "left")
    g = p.groupBy("sku").agg(
        F.count(F.lit(1)).alias("product_lines"), F.count(F.when(F.col("_mods") > 0, 1)).alias("with_modifier"),
        F.coalesce(F.sum("_mods"), F.lit(0)).cast("bigint").alias("modifier_lines"),
        F.coalesce(F.sum("_mod_amount"), F.lit(0.0)).alias("modifier_amount"))
    return g.select("sku", "product_lines", "with_modifier",
                    (F.col("with_modifier") / F.col("product_lines")).alias("attach_rate"),
                    "modifier_lines", "modifier_amount")


def bundle_mix(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Per bundle SKU: bundles sold, childless ones, components and their units, bundle revenue."""
    roled = L.with_roles(line_jobs.distinct_lines(spark, location), rules)
    bundles = roled.where("is_bundle")
    comps = L.bundle_components(roled, bundles).groupBy(F.col("bundle_line_id").alias("_bundle")).agg(
        F.count(F.lit(1)).alias("_components"), F.sum("quantity").alias("_units"))
    j = bundles.join(comps, F.col("order_detail_id") == F.col("_bundle"), "left")
    return j.groupBy("sku").agg(
        F.count(F.lit(1)).alias("bundles"), F.count(F.when(F.col("_components").isNull(), 1)).alias("childless"),
        F.coalesce(F.sum("_components"), F.lit(0)).cast("bigint").alias("components"),
        F.coalesce(F.sum("_units"), F.lit(0.0)).alias("component_units"),
        F.sum("total_order_amount").alias("amount"))


def money_leakage_report(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Per current order: modifier money dropped by the SKU match and header tax or charge not shared out."""
    cur = current_orders(spark, location)
    lines = L.with_roles(line_jobs.distinct_lines(spark, location), rules)
    return money_leaks(cur, lines, L.prorate(lines, cur), rules)


def money_leaks(cur: DataFrame, lines: DataFrame, prorated: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """``money_leakage_report`` from current orders, their distinct lines with roles, and the same lines prorated."""
    shared = prorated.groupBy("order_id").agg(F.sum("tax_amount").alias("_tax"), F.sum("additional_charge").alias("_charge"))
    parents = lines.where("is_product").select(F.col("order_detail_id").alias("_pid"), F.col("sku").alias("_psku"))
    mods = lines.where("is_modifier").join(parents, F.col("parent_order_detail_id") == F.col("_pid"))
    dropped = (mods.where(F.col("sku").isNull() | F.col("_psku").isNull() | (F.col("sku") != F.col("_psku")))
               .groupBy("order_id").agg(F.sum("total_order_amount").alias("_dropped")))
    j = cur.select("order_id", "total_tax_amount", "total_additional_final_amount") \
        .join(shared, "order_id", "left").join(dropped, "order_id", "left")
    out = j.select("order_id", _z(F.col("_dropped")).alias("dropped_modifier_amount"),
                   (_z(F.col("total_tax_amount")) - _z(F.col("_tax"))).alias("lost_tax"),
                   (_z(F.col("total_additional_final_amount")) - _z(F.col("_charge"))).alias("lost_charge"))
    leak = None
    for c in ("dropped_modifier_amount", "lost_tax", "lost_charge"):
        cond = F.abs(F.col(c)) > rules.tolerance
        leak = cond if leak is None else leak | cond
    return out.where(leak)


def variant_attribute_share(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Share of beverage items per month carrying each value of each drink attribute.

    Beverage items are sold items (bundles expanded, modifiers folded) with a
    temperature or size attribute. One row per (month, attribute, value),
    NULL values included, with share = items / beverage items of the month.
    """
    from possum.functions.variants import VARIANT_COLUMNS, variant_columns
    from possum.operators import facts
    cur = current_orders(spark, location).where(H.payment_status_item_variant() != "CANCELLED").select(
        "order_id", calendar.month_key(calendar.utc_date(F.col("order_date"))).alias("localMonth"))
    items = facts.base_items(line_jobs.prepared_lines(spark, location, rules), rules).join(cur, "order_id")
    v = items.select("localMonth", *[c.alias(n) for n, c in variant_columns(F.col("sku"), F.col("mod_product_name"))
                                     .items()])
    bev = v.where(F.col("variantAvailablein").isNotNull() | F.col("variantSize").isNotNull())
    stack = ", ".join(f"'{c}', `{c}`" for c in VARIANT_COLUMNS)
    long = bev.selectExpr("localMonth", f"stack({len(VARIANT_COLUMNS)}, {stack}) as (attribute, value)")
    g = long.groupBy("localMonth", "attribute", "value").agg(F.count(F.lit(1)).alias("items"))
    totals = bev.groupBy("localMonth").agg(F.count(F.lit(1)).alias("beverage_items"))
    return g.join(totals, "localMonth").withColumn("share", F.col("items") / F.col("beverage_items"))
