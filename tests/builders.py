"""Building small export tables for tests.

All values produced here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from possum.sources import schemas

DAY = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def adjustments(kind: str, *entries: tuple[str, object]) -> str:
    return json.dumps([{f"{kind}_name": n, f"{kind}_amount": a} for n, a in entries])


def order(order_id: str, **kw) -> dict:
    row = {f.name: None for f in schemas.ORDERS.fields}
    row.update(order_id=order_id, order_reference=f"INV-{order_id}", outlet_id="otl-1", outlet_name="Outlet One",
               outlet_code="O-1", channel="pos", channel_detail="store", order_type="dine_in", status="completed",
               payment_status="paid", currency="IDR", order_date=DAY, closed_date=DAY + dt.timedelta(minutes=5),
               synced_at=DAY + dt.timedelta(minutes=10), total_order_amount=0.0, total_tax_amount=0.0,
               total_additional_final_amount=0.0, total_discount_amount=0.0, total_promotion_amount=0.0,
               total_amount=0.0, total_shipping_amount=0.0, subtotal=0.0, order_details="[]", transactions="[]",
               discounts="[]", promotions="[]")
    row.update(kw)
    return row


def line(line_id: str, order_id: str, **kw) -> dict:
    row = {f.name: None for f in schemas.ORDER_LINES.fields}
    row.update(order_detail_id=line_id, order_id=order_id, product_id=f"prd-{line_id}", sku="FOD0001",
               product_name="Item", quantity=1.0, base_price=0.0, total_order_amount=0.0, subtotal=0.0,
               tax_amount=0.0, additional_charge=0.0, tax_percentage=0.0, discount_amount=0.0,
               discount_order_amount=0.0, discounts="[]", promotions="[]")
    row.update(kw)
    return row


def write_tables(spark, folder: str, orders: list[dict], lines: list[dict],
                 master: list[dict] | None = None) -> str:
    """Write the three tables as Parquet under ``folder`` and return it."""
    master = master or [{"sic": "FOD0001", "sic_category_1": "Food", "country": "ID"}]
    for name, rows, schema in (("pos_orders", orders, schemas.ORDERS), ("pos_order_lines", lines, schemas.ORDER_LINES),
                               ("product_master", master, schemas.PRODUCT_MASTER)):
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
