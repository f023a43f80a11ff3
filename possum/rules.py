"""Business constants of the point-of-sale facts, gathered in one place.

Each value reproduces what the order fact, item fact and reconciliation have
always used; pass a modified ``Rules`` to a job to change one.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Marketplace discounts are shown with VAT added back in the order fact.
    marketplace_discount_uplift: float = 1.11
    # Marketplaces recognised in the channel text, tested in this order, and their labels.
    marketplaces: tuple[tuple[str, str], ...] = (
        ("grabfood", "GrabFood - Delivery"),
        ("shopeefood", "ShopeeFood - Delivery"),
        ("gofood", "GoFood - Delivery"),
    )
    # Marketplace whose discounts get special handling.
    uplift_channel_detail: str = "gofood"
    uplift_channel: str = "food_delivery"
    # The marketplace promotion that bundles rename after themselves.
    marketplace_promotion_name: str = "GoFood Promotion"
    # Reporting payment methods read from the header discounts text (SQL LIKE patterns).
    wastage_pattern: str = "%wastage%"
    wastage_label: str = "Wastage"
    staff_meal_pattern: str = "%barista%meal%"
    staff_meal_label: str = "Barista Drink & Snack (100%)"
    # Bundles: product-name LIKE patterns and SKU prefix pattern.
    bundle_name_patterns: tuple[str, ...] = ("%Buy 1%Get 1%", "%Solo Meal%+%")
    bundle_sku_pattern: str = "BND%"
    # The bag-charge row added to each order of the item fact.
    bag_product_name: str = "Small Paper Bag"
    bag_sku: str = "OTH0019"
    # Constant labels of the conformed facts (the platform label names the source system).
    platform_label: str = "POS"
    item_currency: str = "IDR"
    # Product-master lookup.
    master_country: str = "ID"
    sku_prefix_length: int = 7
    # Reconciliation tolerance on unrounded differences.
    tolerance: float = 0.001
    # Corrections of long-standing slips. All are off, so results match the facts as they have
    # always been reported; switch one on to get the corrected figure.
    item_total_adds_tax: bool = False           # items_total = amount - discount + tax, as the order total does
    fix_third_discount: bool = False            # product lines read slot 3's discount from discount_amount
    fix_third_promo_name: bool = False          # promoName3 falls back to the header's third name
    keep_childless_bundle_amounts: bool = False  # a bundle without components keeps its own money
    fill_category: bool = False                 # sic_category_1 is filled from the product master


DEFAULT = Rules()

MATCHED = "✅ Matched"
ANOMALY = "❌ Anomaly"
