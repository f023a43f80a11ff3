-- Line promotions then discounts of lines without a modifier id, totalled per order and name.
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
  SELECT order_id,
    list_concat(coalesce(json_transform(p, '["JSON"]'), []), coalesce(json_transform(d, '["JSON"]'), [])) AS e
  FROM js WHERE product_modifier_id IS NULL
),
flat AS (SELECT order_id, unnest(e) AS x FROM es WHERE len(e) > 0)
SELECT order_id,
  coalesce(json_extract_string(x, '$.promotion_name'), json_extract_string(x, '$.discount_name')) AS name,
  sum(coalesce(try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE),
               try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE), 0)) AS total_amount,
  count(*) AS entries
FROM flat GROUP BY ALL
