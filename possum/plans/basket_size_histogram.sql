-- Current orders by number of product and bundle lines, per channel.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
per AS (SELECT order_id, count(*) AS n FROM dl WHERE product_modifier_id IS NULL GROUP BY order_id),
g AS (SELECT channel, CAST(coalesce(per.n, 0) AS BIGINT) AS basket_lines, count(*) AS orders
      FROM cur LEFT JOIN per USING (order_id) GROUP BY ALL)
SELECT *, orders / sum(orders) OVER (PARTITION BY channel) AS share FROM g
