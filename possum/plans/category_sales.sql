-- Product sales per master category (country ID) and month; duplicate master rows count twice.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
p AS (SELECT * FROM dl WHERE product_modifier_id IS NULL
        AND NOT coalesce(product_name LIKE '%Buy 1%Get 1%' OR product_name LIKE '%Solo Meal%+%' OR sku LIKE 'BND%', false)),
m AS (SELECT sic, sic_category_1 FROM product_master WHERE country = 'ID'),
o AS (SELECT order_id, strftime(CAST(order_date AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS localMonth FROM cur
      WHERE NOT (coalesce(lower(status) = 'cancelled', false) OR coalesce(upper(payment_status) = 'REFUNDED', false)))
SELECT m.sic_category_1, o.localMonth, count(*) AS lines, sum(p.total_order_amount) AS amount
FROM p LEFT JOIN m ON left(p.sku, 7) = m.sic JOIN o ON p.order_id = o.order_id
GROUP BY ALL
