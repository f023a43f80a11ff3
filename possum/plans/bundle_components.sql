-- Component lines of each bundle with their quantity share.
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
), comp AS (
  SELECT l.*, l.parent_order_detail_id AS bundle_line_id,
    l.quantity / nullif(sum(l.quantity) OVER (PARTITION BY l.parent_order_detail_id), 0) AS share
  FROM ln l WHERE l.parent_order_detail_id IN (SELECT order_detail_id FROM ln WHERE is_bundle)
)
SELECT order_detail_id, bundle_line_id, modifier_product_sku AS component_sku, quantity, share FROM comp
