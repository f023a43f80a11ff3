"""The conformed order fact (80 columns) and item fact (95 columns)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.functions import calendar
from possum.functions.jsonarrays import num, slot
from possum.functions.variants import variant_columns
from possum.operators import headers as H
from possum.operators import lines as L
from possum.operators.joins import broadcast_if_bounded
from possum.rules import DEFAULT, Rules
from possum.sources import publish


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


# --- order fact ------------------------------------------------------------------

def order_fact(current: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """One conformed row per current order; a narrow projection, no shuffle beyond the input's.

    Headers may come with their ``basket`` (``headers.with_basket``) instead of ``order_details``.
    """
    o = H.with_parsed_json(current if "basket" in current.columns else H.with_basket(current), "transactions", "discounts")
    tx, ds = F.col("_transactions"), F.col("_discounts")
    primary = H.payment_method_primary(slot(tx, 1, "payment_type_name"), rules)
    cal = H.calendar_columns()
    cols: list[Column] = [
        F.col("order_id").alias("refId"),
        F.col("order_reference").alias("invoiceNumber"),
        F.col("outlet_id").alias("storeId"),
        F.col("customer_id").alias("customerRefId"),
        F.col("customer_phone_number").alias("phoneNumber"),
        primary.alias("paymentMethod1"),
        slot(tx, 2, "payment_type_name").alias("paymentMethod2"),
        slot(tx, 3, "payment_type_name").alias("paymentMethod3"),
        *[num(slot(tx, k, "amount")).alias(f"paymentMethod{k}_amount") for k in (1, 2, 3)],
        H.payment_method_reporting(primary, rules).alias("paymentMethod"),
        H.delivery_method().alias("deliveryMethod"),
        *[c.alias(n) for n, c in cal.items()],
        H.subtotal().alias("subTotal"),
        H.discount_order_variant(rules).alias("discount"),
        H.total_order_variant(rules).alias("total"),
        F.col("total_tax_amount").alias("tax"),
        F.col("total_tax_amount").alias("actual_tax"),
        H.order_status().alias("orderStatus"),
        F.col("total_amount").alias("nettSales"),
        F.col("currency"),
        _null("boolean").alias("useFlashPoint"),
        _null("double").alias("flashPointAmountPaid"),
        _null("double").alias("localCurrencyAmountPaid"),
        F.col("basket.order_detail_id").alias("orderNumber"),
        H.payment_status_order_variant().alias("paymentStatus"),
        H.customer_name().alias("customerName"),
        F.col("customer_email").alias("customerEmail"),
        F.col("outlet_name").alias("storeName"),
        F.col("outlet_code").alias("storeNameInternal"),
        F.col("outlet_id").alias("sh_storeId"),
        H.order_type_order_variant(rules).alias("orderType"),
        F.col("discounts").alias("coupon_applied"),
        _null("string").alias("coupon_accepted"),
        *[slot(ds, k, "discount_name").alias(f"promoName{k}") for k in (1, 2, 3)],
        *[num(slot(ds, k, "discount_amount")).alias(f"promoValue{k}") for k in (1, 2, 3)],
        _null("string").alias("challengeName"),
        *[_null("double").alias(n) for n in ("challengeLoyaltyReward", "challengePointReward", "getFlashPoint",
                                               "getLoyaltyPoint", "ledgerLoyaltyReward", "ledgerPointReward",
                                               "ledgerPointIssued")],
        _null("string").alias("customerTier"),
        F.col("total_amount").alias("totalPay"),
        _null("double").alias("changeInCash"),
        slot(tx, 1, "transaction_id").alias("trx_numbers"),
        F.col("order_date").alias("created_1"),
        _null("timestamp").alias("paid_2"),
        F.col("closed_date").alias("processed_3"),
        F.col("closed_date").alias("completed_4"),
        _null("timestamp").alias("picked_up_5"),
        F.lit(rules.platform_label).alias("userPlatform"),
        F.col("total_shipping_amount").alias("deliveryFee"),
        *[_null("double").alias(n) for n in ("smallOrderFee", "deliveryDiscountFee", "cleanhubDonationAmount")],
        _null("timestamp").alias("estimated_pickup_time"),
        *[_null("string").alias(n) for n in ("appVersionName", "appVersionCode", "financestoreid")],
        *[_null("double").alias(n) for n in ("lat", "long", "flashValuePaid", "packagingFee",
                                               "pointBefore", "pointAfter")],
        F.col("basket.items_qty").alias("items_qty"),
        _null("bigint").alias("vip_and_barista_qty"),
        F.col("basket.food_qty").alias("food_qty"),
    ]
    return o.select(*cols)


# --- item fact -------------------------------------------------------------------

# Header columns the item fact reads; the embedded order details are not among them.
ITEM_HEADER_COLUMNS = ("order_id", "order_reference", "outlet_id", "outlet_name", "customer_id",
                       "customer_phone_number", "customer_email", "channel", "channel_detail", "order_type",
                       "status", "payment_status", "order_date", "closed_date", "total_order_amount",
                       "total_tax_amount", "total_additional_final_amount", "total_discount_amount",
                       "total_promotion_amount", "total_shipping_amount", "subtotal", "transactions",
                       "discounts", "promotions")


def stage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate read by several later steps, and cut its lineage.

    The rows are written once to the session's shared folder, so each consumer
    reads them back instead of recomputing the whole upstream plan, and a lost
    executor never forces a recomputation from the sources. They are kept as
    Parquet, which takes a fraction of a checkpoint's space, and of which each
    consumer reads only its columns.
    """
    return publish.stage(df, "facts")


def prepared_lines(lines: DataFrame, current: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Distinct lines with adjustments parsed, roles set and header tax and charge shared out.

    The lines move once: they are dealt by order for all of these steps.
    """
    distinct = L.distinct_lines_by_order(lines)
    return L.with_roles(L.prorate(L.with_line_adjustments(distinct), current), rules)


def base_items(prepared: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Sold items: plain products with their modifiers folded in, and bundles split into components."""
    products = prepared.where("is_product")
    bundles = prepared.where("is_bundle")
    folded = L.fold_modifiers(products, L.rollup_modifiers(prepared), rules)
    expanded = L.expand_bundles(bundles, L.bundle_components(prepared, bundles), rules)
    return folded.unionByName(expanded, allowMissingColumns=True)


def items_with_bag(items: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Sold items plus one bag-charge row per order."""
    sold = items.withColumns({
        "tax_amount_include": F.lit(0.0),
        "tax_disc_promo": L.embedded_tax(F.col("disc_promo_amount_total"), F.col("tax_percentage")),
    })
    return sold.unionByName(L.charge_rows(items, rules), allowMissingColumns=True)


def line_promo_names_by_order(items: DataFrame) -> DataFrame:
    """Per order, its item promotions then discounts summed by name, names sorted (NULL first).

    The result holds one small array per order: one entry per distinct
    adjustment name used on the order's items.
    """
    entries = F.concat(_or_empty_rows(F.col("i_promotions")), _or_empty_rows(F.col("i_discounts")))
    exploded = items.select("order_id", F.explode(entries).alias("e")).select(
        "order_id",
        F.coalesce(F.col("e.promotion_name"), F.col("e.discount_name")).alias("name"),
        F.coalesce(F.col("e.promotion_amount"), F.col("e.discount_amount"), F.lit(0.0)).alias("amount"))
    by_name = exploded.groupBy("order_id", "name").agg(F.sum("amount").alias("total_amount"))
    return by_name.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("name").isNotNull().alias("_has"), "name",
                                             "total_amount"))).alias("line_promos"))


def _or_empty_rows(c: Column) -> Column:
    return F.coalesce(c, F.array().cast(L.ADJUSTMENT_ROW_TYPE))


def order_promo_slots(current: DataFrame, items: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Header promotion slots, with names taken from the item rows for marketplace orders.

    Amounts always stay the header's. Slot 3 falls back to the header's second
    name, as the item fact has always shown it.
    """
    slots = H.pivot_promo_slots(current, rules)
    names = line_promo_names_by_order(items)
    j = slots.join(names, "order_id", "left")
    item_name = {k: F.when(F.col("gofood_flag"), slot(F.col("line_promos"), k, "name")) for k in (1, 2, 3)}
    return j.withColumns({
        "promoName1": F.coalesce(item_name[1], F.col("promoName1")),
        "promoName2": F.coalesce(item_name[2], F.col("promoName2")),
        "promoName3": F.coalesce(item_name[3], F.col("promoName3" if rules.fix_third_promo_name else "promoName2")),
    }).drop("line_promos")


def item_order_columns(current: DataFrame, promo: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """The order-level columns every item row repeats, computed once per order before the join."""
    o = H.with_parsed_json(current, "transactions").join(promo, "order_id", "left")
    tx = F.col("_transactions")
    primary = H.payment_method_primary(slot(tx, 1, "payment_type_name"), rules)
    g = F.col("promoAmountTotal")
    ntz = calendar.utc_wall_clock
    return o.select(
        F.col("order_id").alias("refId"),
        F.col("order_reference").alias("invoiceNumber"),
        F.col("outlet_id").alias("storeId"),
        F.col("customer_id").alias("customerRefId"),
        F.col("customer_phone_number").alias("phoneNumber"),
        primary.alias("paymentMethod1"),
        slot(tx, 2, "payment_type_name").alias("paymentMethod2"),
        slot(tx, 3, "payment_type_name").alias("paymentMethod3"),
        *[num(slot(tx, k, "amount")).alias(f"paymentMethod{k}_amount") for k in (1, 2, 3)],
        H.payment_method_reporting(primary, rules).alias("paymentMethod"),
        H.delivery_method().alias("deliveryMethod"),
        *[c.alias(n) for n, c in H.calendar_columns().items()],
        H.subtotal().alias("subTotal"),
        H.discount_item_variant(g, rules).alias("discount"),
        H.total_item_variant(g, rules).alias("total"),
        F.col("total_tax_amount").alias("tax"),
        H.order_status().alias("orderStatus"),
        F.col("subtotal").cast("double").alias("nettSales"),
        F.lit(0.0).alias("refund"),
        F.lit(rules.item_currency).alias("currency"),
        F.lit("N").alias("useFlashPoint"),
        F.lit(0.0).alias("flashPointAmountPaid"),
        F.col("subtotal").alias("localCurrencyAmountPaid"),
        F.col("order_reference").alias("orderNumber"),
        H.payment_status_item_variant().alias("paymentStatus"),
        _null("string").alias("customerName"),
        F.col("customer_email").alias("customerEmail"),
        F.col("outlet_name").alias("storeName"),
        F.col("outlet_name").alias("storeNameInternal"),
        F.col("outlet_id").alias("sh_storeId"),
        H.order_type_item_variant(rules).alias("orderType"),
        *[F.col(f"promoName{k}") for k in (1, 2, 3)],
        *[F.col(f"promoAmount{k}").alias(f"promoValue{k}") for k in (1, 2, 3)],
        ntz(F.col("order_date")).alias("_created_1"),
        ntz(F.col("closed_date")).alias("_closed"),
        F.col("total_shipping_amount").cast("double").alias("_delivery_fee"),
    )


def item_fact(orders_current: DataFrame, lines: DataFrame, master: DataFrame,
              rules: Rules = DEFAULT) -> DataFrame:
    """One row per sold product, bundle component or bag charge of a current order.

    Plan: lines are deduplicated, shared out and folded on ``order_id``; the
    order-level columns are computed once per order and joined to the item
    rows on ``order_id`` (inner, so lines without a current header drop); the
    product master is broadcast behind a row-count check.
    """
    headers = stage(orders_current.select(*ITEM_HEADER_COLUMNS))
    return item_fact_of_prepared(headers, stage(prepared_lines(lines, headers, rules)), master, rules)


def item_fact_of_prepared(headers: DataFrame, prepared: DataFrame, master: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """``item_fact`` from current headers and ``prepared_lines`` that are staged already."""
    items = stage(base_items(prepared, rules))
    rows = items_with_bag(items, rules)
    promo = order_promo_slots(headers, items, rules).select(
        "order_id", "promoName1", "promoName2", "promoName3", "promoAmount1", "promoAmount2",
        "promoAmount3", "promoAmountTotal")
    header = item_order_columns(headers, promo, rules)
    dim = broadcast_if_bounded(master.where(F.col("country") == rules.master_country)
                               .select(F.col("sic").alias("_sic"), F.col("sic_category_1").alias("_category")))
    j = (rows.alias("d").join(header.alias("h"), F.col("d.order_id") == F.col("h.refId"), "inner")
         .join(dim, F.left(F.col("d.sku"), F.lit(rules.sku_prefix_length)) == dim["_sic"], "left"))

    def d(c: str) -> Column:
        return F.col(f"d.{c}")

    sku7 = F.left(d("sku"), F.lit(rules.sku_prefix_length))
    toa, tax, disc = d("total_order_amount"), d("tax_amount"), d("disc_promo_amount_total")
    order_cols = [F.col(f"h.{c}").alias(c) for c in header.columns if not c.startswith("_")]
    return j.select(
        *order_cols,
        d("product_id").alias("storehub_productId"),
        d("product_id").alias("flashapp_productId"),
        sku7.alias("storehubSKU"),
        d("product_name").alias("flashAppProductName"),
        d("product_name").alias("globalProductName"),
        sku7.alias("sic"),
        (F.col("_category") if rules.fill_category else _null("string")).alias("sic_category_1"),
        *[_null("string").alias(f"sic_category_{k}") for k in (2, 3)],
        _null("boolean").alias("cupitem"),
        d("quantity").alias("items_quantity"),
        (toa - disc + tax if rules.item_total_adds_tax else toa - disc - tax).alias("items_total"),
        (toa + tax).alias("items_subTotal"),
        tax.alias("items_tax"),
        L.tax_code(d("tax_percentage")).alias("items_taxCode"),
        disc.alias("items_discount"),
        d("base_price").alias("items_unitPrice"),
        *[F.coalesce(slot(d("i_discounts"), k, "discount_name"),
                     slot(d("i_promotions"), k, "promotion_name")).alias(f"items_promoName{k}")
          for k in (1, 2, 3)],
        *[d(f"disc_promo_amount_{k}").alias(f"items_promoValue{k}") for k in (1, 2, 3)],
        F.col("h._created_1").alias("created_1"),
        _null("timestamp_ntz").alias("paid_2"),
        F.col("h._closed").alias("processed_3"),
        F.col("h._closed").alias("completed_4"),
        _null("timestamp_ntz").alias("picked_up_5"),
        F.lit(rules.platform_label).alias("userPlatform"),
        *[c.alias(n) for n, c in variant_columns(d("sku"), d("mod_product_name")).items()],
        F.col("h._delivery_fee").alias("items_deliveryFee"),
        *[_null("double").alias(n) for n in ("items_smallOrderFee", "items_deliveryDiscountFee",
                                               "items_orderAmount")],
        _null("timestamp_ntz").alias("estimated_pickup_time"),
        *[_null("string").alias(n) for n in ("appVersionName", "appVersionCode", "financestoreid")],
        *[_null("double").alias(n) for n in ("lat", "long")],
        d("bundle_product_id").alias("bundleItemId"),
        _null("double").alias("flashValuePaid"),
    )


def presentation_order(df: DataFrame, kind: str) -> DataFrame:
    """Sort a fact for display: orders newest first; items by date and time, then refId."""
    if kind == "orders":
        return df.orderBy(F.col("createdAt").desc())
    if kind == "items":
        return df.orderBy(F.col("localDate").desc(), F.col("localTime").desc(), F.col("refId"))
    if kind == "reconciliation":
        return df.orderBy(F.col("LocalDate").desc(), F.col("RefId"))
    raise ValueError(f"unknown fact kind {kind!r}")
