-- Completed orders' header amount and discount against sums over their lines.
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
  FROM dl WHERE order_id NOT IN (SELECT order_id FROM cur WHERE status = 'cancelled')
),
i AS (SELECT order_id, sum(total_order_amount) AS ia, sum(promo_total) AS idisc FROM ln GROUP BY order_id),
o AS (SELECT order_id, total_order_amount AS oa, coalesce(total_discount_amount, 0) + coalesce(total_promotion_amount, 0) AS odisc
      FROM cur WHERE status IS DISTINCT FROM 'cancelled'),
j AS (SELECT coalesce(i.order_id, o.order_id) AS order_id, ia, oa, idisc, odisc,
        coalesce(ia, 0) - coalesce(oa, 0) AS ad, coalesce(idisc, 0) - coalesce(odisc, 0) AS dd
      FROM i FULL JOIN o ON i.order_id = o.order_id)
SELECT order_id, CASE WHEN abs(ad) > 0.001 OR abs(dd) > 0.001 THEN '❌ Anomaly' ELSE '✅ Matched' END AS Match_Status,
  round(ia, 2) AS Item_Amount, round(oa, 2) AS Order_Amount, round(ad, 2) AS Amount_Difference,
  round(idisc, 2) AS Item_Discount, round(odisc, 2) AS Order_Discount, round(dd, 2) AS Discount_Difference,
  abs(ad) > 0.001 OR abs(dd) > 0.001 AS Is_Anomaly
FROM j
