-- One row per embedded order-details element of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
valid AS (SELECT *, CASE WHEN json_valid(order_details) THEN order_details END AS od_text FROM cur),
arrays AS (SELECT *, CASE WHEN json_type(od_text) = 'ARRAY' THEN od_text END AS od FROM valid),
elems AS (
  SELECT order_id, unnest(json_transform(od, '["JSON"]')) AS e,
    unnest(range(1, CAST(json_array_length(od) AS BIGINT) + 1)) AS position
  FROM arrays WHERE json_array_length(od) > 0
)
SELECT order_id, CAST(position AS INTEGER) AS position,
  json_extract_string(e, '$.order_detail_id') AS order_detail_id,
  json_extract_string(e, '$.product_type') AS product_type,
  json_extract_string(e, '$.sku') AS sku,
  json_extract_string(e, '$.product_name') AS product_name
FROM elems
