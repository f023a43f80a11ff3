-- Header discounts then promotions of each current order, one numbered row each.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
valid AS (
  SELECT *, CASE WHEN json_valid(discounts) THEN discounts END AS d_text,
    CASE WHEN json_valid(promotions) THEN promotions END AS p_text
  FROM cur
),
arrays AS (
  SELECT order_id,
    coalesce(json_transform(CASE WHEN json_type(d_text) = 'ARRAY' THEN d_text END, '["JSON"]'), []) AS d,
    coalesce(json_transform(CASE WHEN json_type(p_text) = 'ARRAY' THEN p_text END, '["JSON"]'), []) AS p
  FROM valid
),
entries AS (
  SELECT order_id,
    list_concat([{'kind': 'discount', 'e': x} FOR x IN d], [{'kind': 'promotion', 'e': x} FOR x IN p]) AS es
  FROM arrays
),
flat AS (
  SELECT order_id, unnest(es) AS x, unnest(range(1, len(es) + 1)) AS position FROM entries WHERE len(es) > 0
)
SELECT order_id, CAST(position AS INTEGER) AS position, x.kind AS kind,
  coalesce(json_extract_string(x.e, '$.discount_name'), json_extract_string(x.e, '$.promotion_name')) AS name,
  coalesce(try_cast(json_extract_string(x.e, '$.discount_amount') AS DOUBLE),
           try_cast(json_extract_string(x.e, '$.promotion_amount') AS DOUBLE), 0) AS amount
FROM flat
