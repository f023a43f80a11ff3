-- Header rows placed on or after 2026-03-01 UTC, without the embedded order details.
SELECT * EXCLUDE (order_details) FROM pos_orders WHERE order_date >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
