-- Each bundle line's promotions regrouped by name and type.
WITH dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
js AS (
  SELECT *,
    CASE WHEN json_type(CASE WHEN json_valid(discounts) THEN discounts END) = 'ARRAY' THEN discounts END AS d,
    CASE WHEN json_type(CASE WHEN json_valid(promotions) THEN promotions END) = 'ARRAY' THEN promotions END AS p,
    coalesce(product_name LIKE '%Buy 1%Get 1%' OR product_name LIKE '%Solo Meal%+%' OR sku LIKE 'BND%', false) AS bundle_like
  FROM dl
),
ln AS (
  SELECT *,
    coalesce(list_sum([coalesce(try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE), 0)
                       FOR x IN coalesce(json_transform(d, '["JSON"]'), [])]), 0)
    + coalesce(list_sum([coalesce(try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE), 0)
                         FOR x IN coalesce(json_transform(p, '["JSON"]'), [])]), 0) AS promo_total,
    product_modifier_id IS NOT NULL AS is_modifier,
    product_modifier_id IS NULL AND bundle_like AS is_bundle,
    product_modifier_id IS NULL AND NOT bundle_like AS is_product
  FROM js
),
flat AS (
  SELECT order_detail_id, product_name AS bundle_name, unnest(json_transform(p, '["JSON"]')) AS x
  FROM ln WHERE is_bundle AND json_array_length(p) > 0
)
SELECT order_detail_id,
  CASE WHEN json_extract_string(x, '$.promotion_name') = 'GoFood Promotion' THEN bundle_name
       ELSE json_extract_string(x, '$.promotion_name') END AS promotion_name,
  json_extract_string(x, '$.promotion_type') AS promotion_type,
  sum(try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE)) AS promotion_amount
FROM flat GROUP BY ALL
