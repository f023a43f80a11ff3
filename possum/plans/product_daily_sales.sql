-- Units and amounts per SKU and order date for products and bundles of orders not cancelled.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
ln AS (
  SELECT *,
    coalesce(list_sum([coalesce(try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE), 0)
      FOR x IN coalesce(json_transform(CASE WHEN json_type(CASE WHEN json_valid(discounts) THEN discounts END) = 'ARRAY' THEN discounts END, '["JSON"]'), [])]), 0)
    + coalesce(list_sum([coalesce(try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE), 0)
      FOR x IN coalesce(json_transform(CASE WHEN json_type(CASE WHEN json_valid(promotions) THEN promotions END) = 'ARRAY' THEN promotions END, '["JSON"]'), [])]), 0) AS promo_total
  FROM dl WHERE product_modifier_id IS NULL
),
o AS (SELECT order_id, CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS localDate FROM cur
      WHERE NOT (coalesce(lower(status) = 'cancelled', false) OR coalesce(upper(payment_status) = 'REFUNDED', false)))
SELECT sku, localDate, count(*) AS lines, sum(quantity) AS units, sum(total_order_amount) AS amount, sum(promo_total) AS promo
FROM ln JOIN o USING (order_id) GROUP BY ALL
