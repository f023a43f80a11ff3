-- Positive adjustments of each line ranked by amount, largest first, ties in entry order.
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
es AS (
  SELECT order_detail_id,
    list_concat(coalesce(json_transform(d, '["JSON"]'), []), coalesce(json_transform(p, '["JSON"]'), [])) AS e
  FROM js
),
flat AS (
  SELECT order_detail_id, unnest(e) AS x, unnest(range(len(e))) AS pos FROM es WHERE len(e) > 0
),
typed AS (
  SELECT order_detail_id, pos,
    coalesce(json_extract_string(x, '$.discount_name'), json_extract_string(x, '$.promotion_name')) AS promo_name,
    coalesce(try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE),
             try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE), 0) AS promo_amount
  FROM flat
)
SELECT order_detail_id,
  CAST(row_number() OVER (PARTITION BY order_detail_id ORDER BY promo_amount DESC, pos) AS INTEGER) AS rank,
  promo_name, promo_amount
FROM typed WHERE promo_amount > 0
