-- Exact repeated rows and repeated keys of the order and line tables.
WITH o AS (SELECT DISTINCT * FROM pos_orders), l AS (SELECT DISTINCT * FROM pos_order_lines),
ok AS (SELECT order_id, count(*) AS n FROM o GROUP BY order_id),
lk AS (SELECT order_detail_id, count(*) AS n FROM l GROUP BY order_detail_id)
SELECT 'pos_orders' AS table_name, (SELECT count(*) FROM pos_orders) AS rows, (SELECT count(*) FROM o) AS distinct_rows,
  (SELECT count(*) FROM ok) AS distinct_keys, (SELECT count(*) FROM ok WHERE n > 1) AS repeated_keys
UNION ALL
SELECT 'pos_order_lines', (SELECT count(*) FROM pos_order_lines), (SELECT count(*) FROM l),
  (SELECT count(*) FROM lk), (SELECT count(*) FROM lk WHERE n > 1)
