-- Bundles replaced by their components with shares of the bundle's money.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
), dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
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
), wsum AS (SELECT order_id, sum(tax_amount) AS ts, sum(additional_charge) AS cs FROM dl GROUP BY order_id),
pr AS (
  SELECT ln.*,
    coalesce(ln.tax_amount / nullif(wsum.ts, 0) * cur.total_tax_amount, 0) AS tax_prorated,
    coalesce(ln.additional_charge / nullif(wsum.cs, 0) * cur.total_additional_final_amount, 0) AS charge_prorated
  FROM ln JOIN wsum USING (order_id) LEFT JOIN cur USING (order_id)
), comp AS (
  SELECT l.*, l.parent_order_detail_id AS bundle_line_id,
    l.quantity / nullif(sum(l.quantity) OVER (PARTITION BY l.parent_order_detail_id), 0) AS share
  FROM pr l WHERE l.parent_order_detail_id IN (SELECT order_detail_id FROM pr WHERE is_bundle)
)
SELECT b.order_detail_id AS bundle_line_id, c.order_detail_id AS component_line_id,
  coalesce(c.product_name, b.product_name) AS product_name,
  coalesce(c.modifier_product_sku, b.sku) AS sku,
  coalesce(c.quantity, b.quantity) AS quantity,
  coalesce(c.total_order_amount, 0) + coalesce(c.share * b.total_order_amount, 0) AS total_order_amount,
  coalesce(c.tax_prorated, 0) + coalesce(c.share * b.tax_prorated, 0) AS tax,
  coalesce(c.promo_total, 0) + coalesce(c.share * b.promo_total, 0) AS promo_total,
  b.product_id AS bundle_product_id, b.product_name AS bundle_name
FROM pr b LEFT JOIN comp c ON b.order_detail_id = c.bundle_line_id
WHERE b.is_bundle
