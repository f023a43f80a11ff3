-- Orders without lines and lines without an order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
lo AS (SELECT order_id, count(*) AS lines, sum(total_order_amount) AS amount FROM dl GROUP BY order_id)
SELECT 'order_without_lines' AS kind, order_id, CAST(0 AS BIGINT) AS lines, total_order_amount AS amount
FROM cur WHERE order_id NOT IN (SELECT order_id FROM lo)
UNION ALL
SELECT 'lines_without_order', order_id, lines, amount FROM lo WHERE order_id NOT IN (SELECT order_id FROM cur)
