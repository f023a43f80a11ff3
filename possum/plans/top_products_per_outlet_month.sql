-- The five SKUs with most units per outlet and month of completed orders.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
o AS (SELECT order_id, outlet_id, strftime(CAST(order_date AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS localMonth FROM cur
      WHERE NOT (coalesce(lower(status) = 'cancelled', false) OR coalesce(upper(payment_status) = 'REFUNDED', false))),
g AS (SELECT outlet_id, localMonth, sku, coalesce(sum(quantity), 0) AS units, count(*) AS lines
      FROM dl JOIN o USING (order_id) WHERE product_modifier_id IS NULL AND sku IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY outlet_id, localMonth ORDER BY units DESC, sku) AS rk FROM g)
SELECT outlet_id, localMonth, CAST(rk AS INTEGER) AS rank, sku, units, lines FROM r WHERE rk <= 5
