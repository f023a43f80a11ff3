-- Three adjustment slots per line; product lines read slot 3's discount from discount_famount.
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
)
SELECT order_detail_id,
  coalesce(try_cast(json_extract_string(d, '$[0].discount_amount') AS DOUBLE), 0)
    + coalesce(try_cast(json_extract_string(p, '$[0].promotion_amount') AS DOUBLE), 0) AS disc_promo_amount_1,
  coalesce(try_cast(json_extract_string(d, '$[1].discount_amount') AS DOUBLE), 0)
    + coalesce(try_cast(json_extract_string(p, '$[1].promotion_amount') AS DOUBLE), 0) AS disc_promo_amount_2,
  coalesce(try_cast(CASE WHEN product_modifier_id IS NULL THEN json_extract_string(d, '$[2].discount_famount')
                         ELSE json_extract_string(d, '$[2].discount_amount') END AS DOUBLE), 0)
    + coalesce(try_cast(json_extract_string(p, '$[2].promotion_amount') AS DOUBLE), 0) AS disc_promo_amount_3
FROM js
