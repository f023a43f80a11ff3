"""Order-line jobs: roles, adjustment slots, proration, modifiers, bundles and the bag row.

Lines are first reduced to one row per ``order_detail_id``; every job that
needs header values (tax and charge to share out) joins the current version
of each order on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.variants import variant_columns
from possum.operators import facts
from possum.operators import lines as L
from possum.operators.joins import broadcast_if_bounded
from possum.plans.orders import current_orders
from possum.rules import DEFAULT, Rules
from possum.sources import tables


def distinct_lines(spark: SparkSession, location: str) -> DataFrame:
    return L.distinct_lines(tables.lines(spark, location))


def _adjusted(spark: SparkSession, location: str) -> DataFrame:
    return L.with_line_adjustments(distinct_lines(spark, location))


def prepared_lines(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Distinct lines with adjustments, roles and shared-out header tax and charge (staged once)."""
    headers = current_orders(spark, location).select(*facts.ITEM_HEADER_COLUMNS)
    return facts.stage(facts.prepared_lines(tables.lines(spark, location), headers, rules))


def split_line_roles(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Each line as plain product, bundle or modifier, and whether its parent is a bundle."""
    roled = L.with_component_flag(L.with_roles(distinct_lines(spark, location), rules))
    return roled.select("order_detail_id", "is_product", "is_bundle", "is_modifier", "is_component")


def flag_bundles(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Bundle flag of each line without a modifier id, by name pattern or SKU prefix."""
    return (distinct_lines(spark, location).where(F.col("product_modifier_id").isNull())
            .select("order_detail_id", L.bundle_flag(rules).alias("is_bundle")))


def line_promo_slots(spark: SparkSession, location: str) -> DataFrame:
    """Three adjustment slots per line (discount k plus promotion k)."""
    return L.line_promo_slots(_adjusted(spark, location))


def line_promo_total(spark: SparkSession, location: str) -> DataFrame:
    """All discounts and promotions of a line, summed."""
    return _adjusted(spark, location).select("order_detail_id", "disc_promo_amount_total")


def line_promo_names(spark: SparkSession, location: str) -> DataFrame:
    """Names of each line's three adjustment slots (discount name, else promotion name)."""
    return _adjusted(spark, location).select("order_detail_id", "items_promoName1", "items_promoName2",
                                             "items_promoName3")


def rank_line_promos(spark: SparkSession, location: str) -> DataFrame:
    """Each line's positive adjustments ranked by amount, largest first."""
    return L.rank_line_promos(_adjusted(spark, location))


def prorate_header_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Header tax and bag charge shared out to each line by its weights."""
    p = L.prorate(distinct_lines(spark, location), current_orders(spark, location))
    return p.select("order_detail_id", "order_id", F.col("tax_amount").alias("tax_prorated"),
                    F.col("additional_charge").alias("charge_prorated"))


def rollup_modifiers(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Modifier lines rolled up to (order, parent line, SKU)."""
    r = L.rollup_modifiers(prepared_lines(spark, location, rules))
    return r.select("order_id", "parent_order_detail_id", "sku", "mod_product_name", "mod_modifier_product_sku",
                    "mod_count", F.col("mod_total_order_amount"), F.col("mod_tax_amount").alias("mod_tax"),
                    F.col("mod_additional_charge").alias("mod_charge"),
                    F.col("mod_disc_promo_amount_total").alias("mod_promo_total"))


def _folded(spark: SparkSession, location: str, rules: Rules) -> DataFrame:
    prepared = prepared_lines(spark, location, rules)
    return L.fold_modifiers(prepared.where("is_product"), L.rollup_modifiers(prepared), rules)


def fold_modifiers(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Plain products with their same-SKU modifiers folded in."""
    return _folded(spark, location, rules).select(
        "order_detail_id", "order_id", "sku", "mod_product_name", "quantity", "base_price", "tax_percentage",
        "total_order_amount", F.col("tax_amount").alias("tax"), F.col("additional_charge").alias("charge"),
        F.col("disc_promo_amount_total").alias("promo_total"))


def item_financials(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Item total, subtotal, tax, discount, tax code and unit price of each folded product.

    The item total subtracts tax, as the item fact always has, so
    ``items_subTotal - items_discount - items_total = 2 * items_tax``.
    """
    f = _folded(spark, location, rules)
    toa, tax, disc = F.col("total_order_amount"), F.col("tax_amount"), F.col("disc_promo_amount_total")
    total = toa - disc + tax if rules.item_total_adds_tax else toa - disc - tax
    return f.select("order_detail_id", total.alias("items_total"), (toa + tax).alias("items_subTotal"),
                    tax.alias("items_tax"), disc.alias("items_discount"),
                    L.tax_code(F.col("tax_percentage")).alias("items_taxCode"),
                    F.col("base_price").alias("items_unitPrice"))


def embedded_tax(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Tax contained in each folded product's discounts at its tax rate."""
    f = _folded(spark, location, rules)
    return f.select("order_detail_id",
                    L.embedded_tax(F.col("disc_promo_amount_total"), F.col("tax_percentage")).alias("tax_disc_promo"))


def bundle_components(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Component lines of each bundle with their quantity share."""
    roled = L.with_roles(distinct_lines(spark, location), rules)
    c = L.bundle_components(roled, roled.where("is_bundle"))
    return c.select("order_detail_id", "bundle_line_id", F.col("modifier_product_sku").alias("component_sku"),
                    "quantity", "share")


def _expanded(spark: SparkSession, location: str, rules: Rules) -> DataFrame:
    prepared = prepared_lines(spark, location, rules)
    bundles = prepared.where("is_bundle")
    return L.expand_bundles(bundles, L.bundle_components(prepared, bundles), rules)


def expand_bundles(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Bundles replaced by their components, each with its share of the bundle's money."""
    e = _expanded(spark, location, rules)
    return e.select("bundle_line_id", "component_line_id", "product_name", "sku", "quantity", "total_order_amount",
                    F.col("tax_amount").alias("tax"), F.col("disc_promo_amount_total").alias("promo_total"),
                    "bundle_product_id", F.col("mod_product_name").alias("bundle_name"))


def regroup_bundle_promos(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Each bundle line's promotions regrouped by name and type."""
    b = L.with_roles(_adjusted(spark, location), rules).where("is_bundle")
    g = b.select("order_detail_id",
                 F.explode(L.regrouped_promotions(F.col("_promo"), F.col("product_name"), rules)).alias("p"))
    return g.select("order_detail_id", "p.promotion_name", "p.promotion_type", "p.promotion_amount")


def lookup_product_master(spark: SparkSession, location: str, country: str = "ID",
                          rules: Rules = DEFAULT) -> DataFrame:
    """Product-master category of each plain product line by SKU prefix, for one country.

    Every matching master row gives a row, so duplicate master rows repeat the line.
    """
    products = L.with_roles(distinct_lines(spark, location), rules).where("is_product")
    sic = F.left(F.col("sku"), F.lit(rules.sku_prefix_length))
    dim = broadcast_if_bounded(tables.master(spark, location).where(F.col("country") == country)
                               .select(F.col("sic").alias("_sic"), "sic_category_1"))
    return (products.withColumn("sic", sic).join(dim, F.col("sic") == dim["_sic"], "left")
            .select("order_detail_id", "sic", "sic_category_1"))


def collect_line_promos(spark: SparkSession, location: str) -> DataFrame:
    """Line promotions then discounts of each order's lines without a modifier id, totalled by name."""
    a = _adjusted(spark, location).where(F.col("product_modifier_id").isNull())

    def entries(arr: str):
        return F.transform(F.coalesce(F.col(arr), F.array()), lambda e: F.struct(
            F.coalesce(e["promotion_name"], e["discount_name"]).alias("name"),
            F.coalesce(L.num(e["promotion_amount"]), L.num(e["discount_amount"]), F.lit(0.0)).alias("amount")))

    x = a.select("order_id", F.explode(F.concat(entries("_promo"), entries("_disc"))).alias("e"))
    return x.groupBy("order_id", F.col("e.name").alias("name")).agg(
        F.sum("e.amount").alias("total_amount"), F.count(F.lit(1)).alias("entries"))


def charge_rows(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """The bag-charge row of each order with items."""
    items = facts.base_items(prepared_lines(spark, location, rules), rules)
    return L.charge_rows(items, rules).select("order_id", "product_name", "sku", "quantity", "subtotal",
                                              "total_order_amount", "tax_amount_include", "tax_percentage",
                                              "base_price")


def override_promo_names(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Header promotion slots with marketplace orders' names taken from their item rows."""
    items = facts.base_items(prepared_lines(spark, location, rules), rules)
    return facts.order_promo_slots(current_orders(spark, location), items, rules).select(
        "order_id", "gofood_flag", "promoName1", "promoName2", "promoName3", "promoAmount1", "promoAmount2",
        "promoAmount3", "promoAmountTotal")


def extract_variants(spark: SparkSession, location: str, rules: Rules = DEFAULT) -> DataFrame:
    """Eleven drink attributes of every sold item, from its SKU and modifier text."""
    items = facts.base_items(prepared_lines(spark, location, rules), rules)
    return items.select("order_id", F.coalesce("order_detail_id", "component_line_id", "bundle_line_id")
                        .alias("line_id"), "product_name", "sku", F.col("mod_product_name").alias("modifier_text"),
                        *[c.alias(n) for n, c in variant_columns(F.col("sku"), F.col("mod_product_name")).items()])
