"""Order-header operators: current versions, classification, money and JSON slots.

Everything here is a narrow per-row projection over the header table, apart
from ``latest_versions``, which is the one shuffle (on ``order_id``) that the
order fact needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.functions.jsonarrays import num, or_empty, parse_array, slot
from possum.rules import DEFAULT, Rules
from possum.sources.schemas import ADJUSTMENT_FIELDS, ORDER_DETAIL_FIELDS, TRANSACTION_FIELDS


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the version with the greatest ``synced_at``.

    Rows tied on ``(order_id, synced_at)`` are exact copies, so any of them
    will do. ``row_number() ... = 1`` lets Spark insert a partial group limit
    before the shuffle, so repeated copies of a hot order collapse map-side.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("synced_at").desc())
    return (orders.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1).drop("_version_rank"))


# --- parsed JSON -------------------------------------------------------------

# Fields of the embedded order details the order fact reads; parsing fewer fields keeps the
# large baskets cheap.
DETAIL_FACT_FIELDS = ("order_detail_id", "product_type")


def details(c: str = "order_details", fields: tuple[str, ...] = ORDER_DETAIL_FIELDS) -> Column:
    return parse_array(F.col(c), fields)


def transactions(c: str = "transactions") -> Column:
    return parse_array(F.col(c), TRANSACTION_FIELDS)


def adjustments_of(c: str) -> Column:
    return parse_array(F.col(c), ADJUSTMENT_FIELDS)


def with_parsed_json(orders: DataFrame, *columns: str) -> DataFrame:
    """Add ``_<column>`` parsed arrays once, so every slot reads the same parse."""
    parsers = {"order_details": lambda col: details(col, DETAIL_FACT_FIELDS), "transactions": transactions,
               "discounts": adjustments_of, "promotions": adjustments_of}
    return orders.withColumns({f"_{c}": parsers[c](c) for c in columns})


def with_basket(orders: DataFrame) -> DataFrame:
    """``order_details`` replaced by ``basket``: its first line id and its counts, all that the order fact reads of it.

    The embedded details are most of a header, so headers that are about to be moved travel much lighter this way.
    """
    parsed = with_parsed_json(orders, "order_details")
    dt = F.col("_order_details")
    return parsed.withColumn("basket", F.struct(
        slot(dt, 1, "order_detail_id").alias("order_detail_id"), *[c.alias(n) for n, c in basket_count_columns(dt).items()],
    )).drop("order_details", "_order_details")


# --- classification ----------------------------------------------------------

def _channel_text() -> Column:
    # NULL when either part is NULL, which disables the marketplace tests.
    return F.lower(F.concat(F.col("channel_detail"), F.col("order_type")))


def payment_method_primary(first_payment_name: Column, rules: Rules = DEFAULT) -> Column:
    s = _channel_text()
    out = None
    for needle, label in rules.marketplaces:
        cond = s.contains(needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(first_payment_name)


def payment_method_reporting(primary: Column, rules: Rules = DEFAULT) -> Column:
    d = F.lower(F.col("discounts"))
    return (F.when(d.like(rules.wastage_pattern), F.lit(rules.wastage_label))
            .when(d.like(rules.staff_meal_pattern), F.lit(rules.staff_meal_label))
            .otherwise(primary))


def delivery_method() -> Column:
    return F.when(F.lower(F.col("order_type")).contains("delivery"), F.lit("Delivery")) \
        .otherwise(F.lit("Pick Up"))


def order_type_order_variant(rules: Rules = DEFAULT) -> Column:
    s = _channel_text()
    cond = None
    for needle, _ in rules.marketplaces:
        cond = s.contains(needle) if cond is None else (cond | s.contains(needle))
    return F.when(cond, F.lit("Delivery")).otherwise(F.lit("Offline"))


def order_type_item_variant(rules: Rules = DEFAULT) -> Column:
    ot, cd = F.lower(F.col("order_type")), F.lower(F.col("channel_detail"))
    cond = None
    for needle, _ in rules.marketplaces:
        c = ot.contains(needle) | cd.contains(needle)
        cond = c if cond is None else (cond | c)
    return F.when(cond, F.lit("Delivery")).otherwise(F.lit("Offline"))


def order_status() -> Column:
    return F.upper(F.col("status"))


def customer_name() -> Column:
    """First and last name; NULL when either is missing."""
    return F.concat(F.col("customer_first_name"), F.lit(" "), F.col("customer_last_name"))


def payment_status_order_variant() -> Column:
    return F.when(F.col("status") == "cancelled", F.lit("CANCELLED")).otherwise(F.lit("COMPLETED"))


def payment_status_item_variant() -> Column:
    cond = (F.lower(F.col("status")) == "cancelled") | (F.upper(F.col("payment_status")) == "REFUNDED")
    return F.when(cond, F.lit("CANCELLED")).otherwise(F.lit("COMPLETED"))


# --- money -------------------------------------------------------------------

def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def subtotal() -> Column:
    return F.col("total_order_amount") + F.col("total_tax_amount") + F.col("total_additional_final_amount")


def _is_uplift_channel(rules: Rules) -> Column:
    return F.col("channel_detail") == rules.uplift_channel_detail


def _rest_of_total() -> Column:
    return _z(F.col("total_additional_final_amount")) + _z(F.col("total_tax_amount"))


def discount_order_variant(rules: Rules = DEFAULT) -> Column:
    dp = F.col("total_discount_amount") + F.col("total_promotion_amount")
    return F.when(_is_uplift_channel(rules), dp * F.lit(rules.marketplace_discount_uplift)).otherwise(dp)


def total_order_variant(rules: Rules = DEFAULT) -> Column:
    a = F.col("total_order_amount")
    dp = F.col("total_discount_amount") + F.col("total_promotion_amount")
    uplifted = a - _z(dp * F.lit(rules.marketplace_discount_uplift)) + _rest_of_total()
    plain = a - (_z(F.col("total_discount_amount")) + _z(F.col("total_promotion_amount"))) + _rest_of_total()
    return F.when(_is_uplift_channel(rules), uplifted).otherwise(plain)


def discount_item_variant(adjustment_total: Column, rules: Rules = DEFAULT) -> Column:
    dp = F.col("total_discount_amount") + F.col("total_promotion_amount")
    return F.when(_is_uplift_channel(rules), adjustment_total).otherwise(dp)


def total_item_variant(adjustment_total: Column, rules: Rules = DEFAULT) -> Column:
    a = F.col("total_order_amount")
    marketplace = a - _z(adjustment_total) + _rest_of_total()
    plain = a - (_z(F.col("total_discount_amount")) + _z(F.col("total_promotion_amount"))) + _rest_of_total()
    return F.when(_is_uplift_channel(rules), marketplace).otherwise(plain)


# --- calendar ----------------------------------------------------------------

def calendar_columns(ts: str = "order_date") -> dict[str, Column]:
    t = F.col(ts)
    d = calendar.utc_date(t)
    return {
        "createdAt": t,
        "localTime": calendar.utc_wall_clock(t),
        "localDate": d,
        "localMonth": calendar.month_key(d),
        "localWeek": calendar.iso_week_key(d),
    }


# --- adjustments (header discounts then promotions) ----------------------------

def adjustment_entries(discounts: Column, promotions: Column) -> Column:
    """``array<struct<kind, name, amount>>``: discounts then promotions, NULL arrays empty.

    name is the discount name, else the promotion name; amount is the discount
    amount as a number, else the promotion amount, else 0.
    """
    def entry(kind: str):
        return lambda e: F.struct(
            F.lit(kind).alias("kind"),
            F.coalesce(e["discount_name"], e["promotion_name"]).alias("name"),
            F.coalesce(num(e["discount_amount"]), num(e["promotion_amount"]), F.lit(0.0)).alias("amount"))
    return F.concat(F.transform(or_empty(discounts), entry("discount")),
                    F.transform(or_empty(promotions), entry("promotion")))


def adjustment_total(entries: Column) -> Column:
    """Sum of all adjustment amounts; NULL when the order has none."""
    return F.when(F.size(entries) > 0,
                  F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["amount"]))


def uplift_flag(rules: Rules = DEFAULT) -> Column:
    return F.coalesce((F.col("channel") == rules.uplift_channel)
                      & (F.col("channel_detail") == rules.uplift_channel_detail), F.lit(False))


def promo_slot_columns(entries: Column, n: int = 3) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for k in range(1, n + 1):
        out[f"promoName{k}"] = slot(entries, k, "name")
        out[f"promoAmount{k}"] = slot(entries, k, "amount")
    return out


def pivot_promo_slots(current: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Per order with at least one header adjustment: three name/amount slots, the total and the flag."""
    e = adjustment_entries(adjustments_of("discounts"), adjustments_of("promotions"))
    return (current.select("order_id", "channel", "channel_detail", e.alias("_e"))
            .where(F.size("_e") > 0)
            .select("order_id", *[c.alias(k) for k, c in promo_slot_columns(F.col("_e")).items()],
                    adjustment_total(F.col("_e")).alias("promoAmountTotal"),
                    uplift_flag(rules).alias("gofood_flag")))


def explode_adjustments(current: DataFrame) -> DataFrame:
    e = adjustment_entries(adjustments_of("discounts"), adjustments_of("promotions"))
    return (current.select("order_id", F.posexplode(e).alias("_pos", "_e"))
            .select("order_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_e.kind").alias("kind"), F.col("_e.name").alias("name"),
                    F.col("_e.amount").alias("amount")))


# --- embedded order details --------------------------------------------------

def basket_count_columns(parsed_details: Column) -> dict[str, Column]:
    """Entries and food entries of the embedded order details; NULL for NULL, empty or malformed."""
    has = F.size(F.coalesce(parsed_details, F.array())) > 0
    food = F.size(F.filter(parsed_details, lambda e: F.coalesce(e["product_type"].contains("Food"), F.lit(False))))
    return {"items_qty": F.when(has, F.size(parsed_details)).cast("bigint"),
            "food_qty": F.when(has, food).cast("bigint")}


def explode_order_details(current: DataFrame) -> DataFrame:
    return (current.select("order_id", F.posexplode(details()).alias("_pos", "_e"))
            .select("order_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    *[F.col(f"_e.{f}").alias(f) for f in ("order_detail_id", "product_type", "sku", "product_name")]))


# --- whole-order projections used by several jobs --------------------------------

def classified(current: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Current headers with their payment, fulfilment, status and calendar columns added."""
    parsed = with_parsed_json(current, "transactions")
    first_name = slot(F.col("_transactions"), 1, "payment_type_name")
    primary = payment_method_primary(first_name, rules)
    return parsed.withColumns({
        "paymentMethod1": primary,
        "paymentMethod": payment_method_reporting(primary, rules),
        "deliveryMethod": delivery_method(),
        "orderType": order_type_order_variant(rules),
        "orderStatus": order_status(),
        "paymentStatus": payment_status_order_variant(),
        "paymentStatus_item": payment_status_item_variant(),
        **calendar_columns(),
    })
