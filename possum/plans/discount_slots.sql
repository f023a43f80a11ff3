-- First three header discounts of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
valid AS (SELECT *, CASE WHEN json_valid(discounts) THEN discounts END AS d_text FROM cur),
arrays AS (SELECT *, CASE WHEN json_type(d_text) = 'ARRAY' THEN d_text END AS d FROM valid)
SELECT order_id,
  json_extract_string(d, '$[0].discount_name') AS promoName1,
  json_extract_string(d, '$[1].discount_name') AS promoName2,
  json_extract_string(d, '$[2].discount_name') AS promoName3,
  try_cast(json_extract_string(d, '$[0].discount_amount') AS DOUBLE) AS promoValue1,
  try_cast(json_extract_string(d, '$[1].discount_amount') AS DOUBLE) AS promoValue2,
  try_cast(json_extract_string(d, '$[2].discount_amount') AS DOUBLE) AS promoValue3
FROM arrays
