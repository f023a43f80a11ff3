-- Tax contained in each folded product's discounts.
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
), roll AS (
  SELECT order_id, parent_order_detail_id, sku,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name) AS mod_product_name,
    string_agg(DISTINCT modifier_product_sku, ',' ORDER BY modifier_product_sku) AS mod_modifier_product_sku,
    count(*) AS mod_count,
    sum(total_order_amount) AS mod_total_order_amount, sum(tax_prorated) AS mod_tax,
    sum(charge_prorated) AS mod_charge, sum(promo_total) AS mod_promo_total
  FROM pr WHERE is_modifier
  GROUP BY order_id, parent_order_detail_id, sku
), fold AS (
  SELECT p.order_detail_id, p.order_id, p.sku, r.mod_product_name, p.quantity, p.base_price, p.tax_percentage,
    coalesce(p.total_order_amount, 0) + coalesce(r.mod_total_order_amount, 0) AS total_order_amount,
    coalesce(p.tax_prorated, 0) + coalesce(r.mod_tax, 0) AS tax,
    coalesce(p.charge_prorated, 0) + coalesce(r.mod_charge, 0) AS charge,
    coalesce(p.promo_total, 0) + coalesce(r.mod_promo_total, 0) AS promo_total
  FROM pr p LEFT JOIN roll r
    ON p.order_id = r.order_id AND p.sku = r.sku AND p.order_detail_id = r.parent_order_detail_id
  WHERE p.is_product
)
SELECT order_detail_id, promo_total - promo_total / nullif(1 + tax_percentage / 100, 0) AS tax_disc_promo FROM fold
