"""Declared schemas of the point-of-sale export tables.

Every column may be null unless stated; identifiers are text, money is double,
timestamps are UTC instants and the four JSON columns are JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _struct(
    ("order_id", S),
    ("order_reference", S),
    ("outlet_id", S),
    ("outlet_name", S),
    ("outlet_code", S),
    ("customer_id", S),
    ("customer_phone_number", S),
    ("customer_first_name", S),
    ("customer_last_name", S),
    ("customer_email", S),
    ("channel", S),
    ("channel_detail", S),
    ("order_type", S),
    ("status", S),
    ("payment_status", S),
    ("currency", S),
    ("order_date", TS),
    ("closed_date", TS),
    ("synced_at", TS),
    ("total_order_amount", D),
    ("total_tax_amount", D),
    ("total_additional_final_amount", D),
    ("total_discount_amount", D),
    ("total_promotion_amount", D),
    ("total_amount", D),
    ("total_shipping_amount", D),
    ("subtotal", D),
    ("order_details", S),
    ("transactions", S),
    ("discounts", S),
    ("promotions", S),
)

ORDER_LINES = _struct(
    ("order_detail_id", S),
    ("order_id", S),
    ("parent_order_detail_id", S),
    ("product_id", S),
    ("sku", S),
    ("product_name", S),
    ("product_generic_name", S),
    ("product_modifier_id", S),
    ("modifier_product_sku", S),
    ("quantity", D),
    ("base_price", D),
    ("total_order_amount", D),
    ("subtotal", D),
    ("tax_amount", D),
    ("additional_charge", D),
    ("tax_percentage", D),
    ("discount_amount", D),
    ("discount_order_amount", D),
    ("discounts", S),
    ("promotions", S),
)

PRODUCT_MASTER = _struct(
    ("sic", S),
    ("sic_category_1", S),
    ("country", S),
)

TABLES: dict[str, T.StructType] = {
    "pos_orders": ORDERS,
    "pos_order_lines": ORDER_LINES,
    "product_master": PRODUCT_MASTER,
}

# Fields read from the elements of each JSON array column. Every field is
# parsed as text and converted afterwards, so quoted numbers survive.
ORDER_DETAIL_FIELDS = ("order_detail_id", "line_no", "product_id", "sku", "product_name",
                       "product_type", "base_price", "notes")
TRANSACTION_FIELDS = ("transaction_id", "payment_type_name", "amount")
ADJUSTMENT_FIELDS = ("discount_name", "discount_amount", "discount_famount", "discount_type",
                     "promotion_name", "promotion_amount", "promotion_type")
