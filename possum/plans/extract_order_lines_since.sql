-- Lines whose order has a header row placed on or after 2026-03-01 UTC.
SELECT * FROM pos_order_lines
WHERE order_id IN (SELECT order_id FROM pos_orders WHERE order_date >= TIMESTAMPTZ '2026-03-01 00:00:00+00')
