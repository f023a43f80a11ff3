-- Uses and cost of header discounts and promotions per month of completed orders.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
valid AS (
  SELECT *, CASE WHEN json_valid(discounts) THEN discounts END AS d_text,
    CASE WHEN json_valid(promotions) THEN promotions END AS p_text
  FROM cur WHERE status IS DISTINCT FROM 'cancelled'
),
arrays AS (
  SELECT order_id, strftime(CAST(order_date AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS localMonth,
    list_concat([{'kind': 'discount', 'e': x} FOR x IN coalesce(json_transform(CASE WHEN json_type(d_text) = 'ARRAY' THEN d_text END, '["JSON"]'), [])],
                [{'kind': 'promotion', 'e': x} FOR x IN coalesce(json_transform(CASE WHEN json_type(p_text) = 'ARRAY' THEN p_text END, '["JSON"]'), [])]) AS es
  FROM valid
),
flat AS (SELECT order_id, localMonth, unnest(es) AS x FROM arrays WHERE len(es) > 0)
SELECT localMonth, x.kind AS kind,
  coalesce(json_extract_string(x.e, '$.discount_name'), json_extract_string(x.e, '$.promotion_name')) AS name,
  count(*) AS uses, count(DISTINCT order_id) AS orders,
  sum(coalesce(try_cast(json_extract_string(x.e, '$.discount_amount') AS DOUBLE),
               try_cast(json_extract_string(x.e, '$.promotion_amount') AS DOUBLE), 0)) AS amount
FROM flat GROUP BY ALL
