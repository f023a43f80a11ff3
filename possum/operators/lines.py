"""Order-line operators: roles, adjustment slots, proration, modifiers and bundles.

The item fact is built from these steps, in this order:

1. ``distinct_lines``   - one row per ``order_detail_id`` (copies collapse map-side)
2. ``with_line_adjustments`` - slot amounts, totals and names from the line JSON
3. ``prorate``          - header tax and bag charge shared out by line weights
4. ``rollup_modifiers`` / ``fold_modifiers`` - modifiers folded into their product
5. ``bundle_components`` / ``expand_bundles`` - bundles replaced by components

Quantities per bundle are aggregated with partial aggregation and joined back
rather than computed with a window, so a hot bundle is combined map-side and a
skewed join can be split by AQE. Weights per order are summed in a window: the
lines meet their order's header anyway, and so they move only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.jsonarrays import num, or_empty, parse_array, slot, sum_field
from possum.rules import DEFAULT, Rules
from possum.sources.schemas import ADJUSTMENT_FIELDS

# Adjustments as every item row carries them: names as text, amounts as numbers.
ADJUSTMENT_ROW_TYPE = ("array<struct<discount_name:string,discount_amount:double,promotion_name:string,"
                       "promotion_type:string,promotion_amount:double>>")

MEASURES = ("subtotal", "total_order_amount", "tax_amount", "additional_charge", "discount_amount",
            "discount_order_amount", "disc_promo_amount_1", "disc_promo_amount_2",
            "disc_promo_amount_3", "disc_promo_amount_total")


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``order_detail_id``; rows sharing it are exact copies."""
    return lines.dropDuplicates(["order_detail_id"])


def distinct_lines_by_order(lines: DataFrame) -> DataFrame:
    """``distinct_lines`` dealt by ``order_id``, for steps that go on by order.

    Copies of a line name the same order, so they meet there, and whole lines
    need not move a second time to meet their order.
    """
    return lines.repartition("order_id").dropDuplicates(["order_id", "order_detail_id"])


# --- roles ---------------------------------------------------------------------

def bundle_flag(rules: Rules = DEFAULT) -> Column:
    """True for bundle products by name pattern or SKU prefix; case-sensitive, never NULL."""
    cond = F.col("sku").like(rules.bundle_sku_pattern)
    for p in rules.bundle_name_patterns:
        cond = F.col("product_name").like(p) | cond
    return F.coalesce(cond, F.lit(False))


def with_roles(lines: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Add ``is_modifier``, ``is_bundle`` and ``is_product``; every line is exactly one of them."""
    no_mod = F.col("product_modifier_id").isNull()
    flag = bundle_flag(rules)
    return lines.withColumns({
        "is_modifier": ~no_mod,
        "is_bundle": no_mod & flag,
        "is_product": no_mod & ~flag,
    })


def with_component_flag(roled: DataFrame) -> DataFrame:
    """Add ``is_component``: the line's parent is a bundle line."""
    bundle_ids = (roled.where("is_bundle").select(F.col("order_detail_id").alias("_bundle_id"))
                  .distinct().alias("b"))
    return (roled.alias("l").join(bundle_ids, F.col("l.parent_order_detail_id") == F.col("b._bundle_id"), "left")
            .select("l.*", F.col("b._bundle_id").isNotNull().alias("is_component")))


# --- adjustments of a line -------------------------------------------------------

def with_line_adjustments(lines: DataFrame) -> DataFrame:
    """Parse the line JSON once and add its slot amounts, total and names.

    ``disc_promo_amount_k`` adds discount k and promotion k (each 0 when
    missing). Product lines have always read slot 3's discount from the key
    ``discount_famount``, so ``disc_promo_amount_3_product`` keeps that slip
    for them; modifiers and bundle components use ``disc_promo_amount_3``.
    """
    d, p = F.col("_disc"), F.col("_promo")

    def amount(k: int, key: str = "discount_amount") -> Column:
        return _z(num(slot(d, k, key))) + _z(num(slot(p, k, "promotion_amount")))

    parsed = lines.withColumns({"_disc": parse_array(F.col("discounts"), ADJUSTMENT_FIELDS),
                                "_promo": parse_array(F.col("promotions"), ADJUSTMENT_FIELDS)})
    return parsed.withColumns({
        "disc_promo_amount_1": amount(1),
        "disc_promo_amount_2": amount(2),
        "disc_promo_amount_3": amount(3),
        "disc_promo_amount_3_product": amount(3, "discount_famount"),
        "disc_promo_amount_total": sum_field(d, "discount_amount") + sum_field(p, "promotion_amount"),
        **{f"items_promoName{k}": F.coalesce(slot(d, k, "discount_name"), slot(p, k, "promotion_name"))
           for k in (1, 2, 3)},
    })


def line_promo_slots(adjusted: DataFrame) -> DataFrame:
    third = F.when(F.col("product_modifier_id").isNull(), F.col("disc_promo_amount_3_product")) \
        .otherwise(F.col("disc_promo_amount_3"))
    return adjusted.select("order_detail_id", "disc_promo_amount_1", "disc_promo_amount_2",
                           third.alias("disc_promo_amount_3"))


def ranked_promos(discounts: Column, promotions: Column) -> Column:
    """Positive adjustments of a line, largest first, equal amounts in entry order.

    Entries are discounts then promotions; name is the discount name, else the
    promotion name; amount is the discount amount as a number, else the
    promotion amount, else 0.
    """
    entries = F.concat(or_empty(discounts), or_empty(promotions))
    typed = F.transform(entries, lambda e, i: F.struct(
        i.alias("pos"),
        F.coalesce(e["discount_name"], e["promotion_name"]).alias("promo_name"),
        F.coalesce(num(e["discount_amount"]), num(e["promotion_amount"]), F.lit(0.0)).alias("promo_amount")))
    positive = F.filter(typed, lambda e: e["promo_amount"] > 0)
    ordered = F.array_sort(positive, lambda a, b: F.when(a["promo_amount"] > b["promo_amount"], -1)
                           .when(a["promo_amount"] < b["promo_amount"], 1)
                           .otherwise(a["pos"] - b["pos"]))
    return F.transform(ordered, lambda e: F.struct(e["promo_name"].alias("promo_name"),
                                                   e["promo_amount"].alias("promo_amount")))


def rank_line_promos(adjusted: DataFrame) -> DataFrame:
    return (adjusted.select("order_detail_id", F.posexplode(ranked_promos(F.col("_disc"), F.col("_promo")))
                            .alias("_pos", "_e"))
            .select("order_detail_id", (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_e.promo_name").alias("promo_name"), F.col("_e.promo_amount").alias("promo_amount")))


# --- proration -----------------------------------------------------------------------

def prorate(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Share each order's header tax and bag charge out to its lines by weight.

    ``tax_prorated = tax_amount / sum(tax_amount) * total_tax_amount`` over all
    lines of the order (every role), likewise ``charge_prorated`` with
    ``additional_charge``. A NULL weight or total, a missing header or a zero
    weight sum gives 0. The raw weights are kept as ``tax_weight`` and
    ``charge_weight``; ``tax_amount`` and ``additional_charge`` become the shares.
    """
    order = Window.partitionBy("order_id")
    summed = lines.withColumns({"_tax_sum": F.sum("tax_amount").over(order), "_charge_sum": F.sum("additional_charge").over(order)})
    totals = headers.select("order_id", F.col("total_tax_amount").alias("_tax_total"),
                            F.col("total_additional_final_amount").alias("_charge_total"))
    out = summed.join(totals, "order_id", "left")
    tax = F.coalesce(F.try_divide(F.col("tax_amount"), F.col("_tax_sum")) * F.col("_tax_total"), F.lit(0.0))
    charge = F.coalesce(F.try_divide(F.col("additional_charge"), F.col("_charge_sum")) * F.col("_charge_total"),
                        F.lit(0.0))
    return (out.withColumns({"tax_weight": F.col("tax_amount"), "charge_weight": F.col("additional_charge")})
            .withColumns({"tax_amount": tax, "additional_charge": charge})
            .drop("_tax_sum", "_charge_sum", "_tax_total", "_charge_total"))


# --- modifiers ------------------------------------------------------------------------

def _joined_distinct(c: str) -> Column:
    s = F.array_sort(F.collect_set(c))
    return F.when(F.size(s) > 0, F.array_join(s, ","))


def rollup_modifiers(prorated: DataFrame) -> DataFrame:
    """Modifier lines summed per (order, parent line, SKU), with sorted distinct names and SKUs."""
    mods = prorated.where(F.col("product_modifier_id").isNotNull())
    return mods.groupBy("order_id", "parent_order_detail_id", "sku").agg(
        _joined_distinct("product_name").alias("mod_product_name"),
        _joined_distinct("modifier_product_sku").alias("mod_modifier_product_sku"),
        F.count(F.lit(1)).alias("mod_count"),
        *[F.sum(m).alias(f"mod_{m}") for m in MEASURES])


def fold_modifiers(products: DataFrame, rollup: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Fold each plain product's modifiers into it.

    The rollup matches on order, SKU and parent line, so a modifier whose SKU
    is NULL or differs from its product's contributes nowhere. Each measure
    becomes own + modifiers, NULL read as 0. Product slot 3 keeps its
    ``discount_famount`` reading.
    """
    p, r = products.alias("p"), rollup.alias("r")
    cond = ((F.col("p.order_id") == F.col("r.order_id")) & (F.col("p.sku") == F.col("r.sku"))
            & (F.col("p.order_detail_id") == F.col("r.parent_order_detail_id")))
    j = p.join(r, cond, "left")
    own = {m: F.col(f"p.{m}") for m in MEASURES}
    if not rules.fix_third_discount:
        own["disc_promo_amount_3"] = F.col("p.disc_promo_amount_3_product")
    folded = {m: _z(own[m]) + _z(F.col(f"r.mod_{m}")) for m in MEASURES}
    keep = ("order_id", "order_detail_id", "product_id", "product_name", "product_generic_name", "sku", "quantity")
    return j.select(
        *[F.col(f"p.{c}").alias(c) for c in keep[:5]],
        F.lit(None).cast("string").alias("bundle_product_id"),
        F.col("r.mod_product_name").alias("mod_product_name"),
        F.col("r.mod_modifier_product_sku").alias("mod_modifier_product_sku"),
        *[F.col(f"p.{c}").alias(c) for c in keep[5:]],
        *[c.alias(m) for m, c in folded.items()],
        F.col("p.tax_percentage").alias("tax_percentage"), F.col("p.base_price").alias("base_price"),
        F.col("r.mod_count").alias("mod_count"),
        _normalised(F.col("p._promo")).alias("i_promotions"),
        _normalised(F.col("p._disc")).alias("i_discounts"),
    )


def _normalised(arr: Column) -> Column:
    """Parsed adjustments with amounts as numbers, the shape every item row carries."""
    return F.transform(arr, lambda e: F.struct(
        e["discount_name"].alias("discount_name"), num(e["discount_amount"]).alias("discount_amount"),
        e["promotion_name"].alias("promotion_name"), e["promotion_type"].alias("promotion_type"),
        num(e["promotion_amount"]).alias("promotion_amount")))


# --- bundles ------------------------------------------------------------------------------

def bundle_components(lines: DataFrame, bundles: DataFrame) -> DataFrame:
    """Lines whose parent is a bundle line (whatever their modifier id), with their share.

    ``share = quantity / sum(quantity)`` over the lines with the same parent;
    NULL when the quantity is NULL or the sum is 0.
    """
    ids = bundles.select(F.col("order_detail_id").alias("bundle_line_id")).alias("b")
    comps = lines.alias("l").join(ids, F.col("l.parent_order_detail_id") == F.col("b.bundle_line_id"), "inner") \
        .select("l.*", "b.bundle_line_id")
    sums = comps.groupBy("bundle_line_id").agg(F.sum("quantity").alias("_q_sum"))
    return (comps.join(sums, "bundle_line_id", "left")
            .withColumn("share", F.try_divide(F.col("quantity"), F.col("_q_sum"))).drop("_q_sum"))


def regrouped_promotions(promos: Column, bundle_name: Column, rules: Rules = DEFAULT) -> Column:
    """A bundle's promotions regrouped by (name, type) with amounts summed.

    The marketplace promotion takes the bundle's name. A group whose elements
    have no numeric amount sums to NULL. Groups keep first-appearance order.
    """
    entries = F.transform(or_empty(promos), lambda e: F.struct(
        F.when(e["promotion_name"] == rules.marketplace_promotion_name, bundle_name)
        .otherwise(e["promotion_name"]).alias("promotion_name"),
        e["promotion_type"].alias("promotion_type"),
        num(e["promotion_amount"]).alias("promotion_amount")))
    keys = F.array_distinct(F.transform(entries, lambda e: F.struct(
        e["promotion_name"].alias("promotion_name"), e["promotion_type"].alias("promotion_type"))))

    def group_sum(k: Column) -> Column:
        members = F.filter(entries, lambda e: e["promotion_name"].eqNullSafe(k["promotion_name"])
                           & e["promotion_type"].eqNullSafe(k["promotion_type"]))
        return F.aggregate(members, F.lit(None).cast("double"),
                           lambda acc, e: F.when(e["promotion_amount"].isNull(), acc)
                           .otherwise(F.coalesce(acc, F.lit(0.0)) + e["promotion_amount"]))

    return F.transform(keys, lambda k: F.struct(
        F.lit(None).cast("string").alias("discount_name"), F.lit(None).cast("double").alias("discount_amount"),
        k["promotion_name"].alias("promotion_name"), k["promotion_type"].alias("promotion_type"),
        group_sum(k).alias("promotion_amount")))


def expand_bundles(bundles: DataFrame, components: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Replace each bundle line by its components (or keep it alone when it has none).

    Each measure becomes component's own + share x bundle's, NULL read as 0,
    so a childless bundle gets 0 everywhere. Name, SKU and quantity come from
    the component, else the bundle; product id, generic name, price, tax rate
    and promotions are the bundle's. The bundle's name is carried as the
    modifier text the variants are read from.

    Components are streamed through an inner join with their (one-row)
    bundle, so AQE can split a bundle with very many components; childless
    bundles are added back through an anti join.
    """
    b = bundles.alias("b")
    c = components.alias("c")
    with_parts = c.join(b, F.col("c.bundle_line_id") == F.col("b.order_detail_id"), "inner")
    childless = b.join(components.select(F.col("bundle_line_id").alias("_has")).distinct(),
                       F.col("b.order_detail_id") == F.col("_has"), "left_anti")
    return (_expanded_rows(with_parts, True, rules)
            .unionByName(_expanded_rows(childless, False, rules)))


def _expanded_rows(j: DataFrame, has_component: bool, rules: Rules) -> DataFrame:
    def comp(name: str, t: str = "string") -> Column:
        return F.col(f"c.{name}") if has_component else F.lit(None).cast(t)

    share = comp("share", "double")
    own = {m: F.col(f"b.{m}") for m in MEASURES}
    if not rules.fix_third_discount:
        # Bundles are product lines, so their slot 3 keeps the product reading.
        own["disc_promo_amount_3"] = F.col("b.disc_promo_amount_3_product")
    if has_component or not rules.keep_childless_bundle_amounts:
        measures = {m: _z(comp(m, "double")) + _z(share * own[m]) for m in MEASURES}
    else:
        measures = {m: _z(own[m]) for m in MEASURES}
    return j.select(
        F.col("b.order_id").alias("order_id"),
        F.col("b.order_detail_id").alias("bundle_line_id"),
        comp("order_detail_id").alias("component_line_id"),
        F.col("b.product_id").alias("product_id"),
        F.col("b.product_id").alias("bundle_product_id"),
        F.coalesce(comp("product_name"), F.col("b.product_name")).alias("product_name"),
        F.col("b.product_generic_name").alias("product_generic_name"),
        F.col("b.product_name").alias("mod_product_name"),
        comp("modifier_product_sku").alias("mod_modifier_product_sku"),
        F.coalesce(comp("modifier_product_sku"), F.col("b.sku")).alias("sku"),
        F.coalesce(comp("quantity", "double"), F.col("b.quantity")).alias("quantity"),
        *[col.alias(m) for m, col in measures.items()],
        F.col("b.tax_percentage").alias("tax_percentage"),
        F.col("b.base_price").alias("base_price"),
        regrouped_promotions(F.col("b._promo"), F.col("b.product_name"), rules).alias("i_promotions"),
        _normalised(F.col("b._disc")).alias("i_discounts"),
    )


# --- the bag row ------------------------------------------------------------------------------

def charge_rows(base_items: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """One bag-charge row per order with items: the summed prorated charge at the order's top tax rate."""
    charge = F.sum("additional_charge")
    return base_items.groupBy("order_id").agg(
        charge.alias("subtotal"), charge.alias("total_order_amount"),
        (charge * F.max(F.col("tax_percentage") / 100)).alias("tax_amount_include"),
        F.max("tax_percentage").alias("tax_percentage"), charge.alias("base_price"),
    ).select(
        "order_id", F.lit(None).cast("string").alias("product_id"),
        F.lit(rules.bag_product_name).alias("product_name"),
        F.lit(None).cast("string").alias("product_generic_name"),
        F.lit(None).cast("string").alias("mod_product_name"), F.lit(rules.bag_sku).alias("sku"),
        F.lit(1.0).alias("quantity"), "subtotal", "total_order_amount",
        F.lit(0.0).alias("tax_amount"), "tax_amount_include",
        F.lit(None).cast("double").alias("additional_charge"),
        F.lit(0.0).alias("discount_amount"), F.lit(0.0).alias("discount_order_amount"),
        F.lit(0.0).alias("disc_promo_amount_total"), F.lit(0.0).alias("tax_disc_promo"),
        *[F.lit(None).cast("double").alias(f"disc_promo_amount_{k}") for k in (1, 2, 3)],
        "tax_percentage", "base_price",
        F.lit(None).cast(ADJUSTMENT_ROW_TYPE).alias("i_promotions"),
        F.lit(None).cast(ADJUSTMENT_ROW_TYPE).alias("i_discounts"),
        F.lit(None).cast("string").alias("mod_modifier_product_sku"),
        F.lit(None).cast("string").alias("bundle_product_id"),
    )


def embedded_tax(promo_total: Column, tax_percentage: Column) -> Column:
    """Tax contained in a discount at the line's rate: d - d / (1 + rate / 100)."""
    return promo_total - F.try_divide(promo_total, 1 + tax_percentage / 100)


def tax_code(tax_percentage: Column) -> Column:
    """Tax rate as text without a trailing ``.0``: 11.0 gives '11', 11.5 gives '11.5'."""
    return F.regexp_replace(tax_percentage.cast("string"), r"\.0$", "")
