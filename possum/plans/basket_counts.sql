-- Embedded basket entries and food entries of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
valid AS (SELECT *, CASE WHEN json_valid(order_details) THEN order_details END AS od_text FROM cur),
arrays AS (SELECT *, CASE WHEN json_type(od_text) = 'ARRAY' THEN od_text END AS od FROM valid),
elems AS (SELECT order_id, json_transform(od, '["JSON"]') AS e FROM arrays)
SELECT order_id,
  CASE WHEN len(e) > 0 THEN CAST(len(e) AS BIGINT) END AS items_qty,
  CASE WHEN len(e) > 0 THEN CAST(len([x FOR x IN e IF json_extract_string(x, '$.product_type') LIKE '%Food%']) AS BIGINT) END AS food_qty
FROM elems
