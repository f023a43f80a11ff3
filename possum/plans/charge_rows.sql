-- The bag-charge row of each order with sold items.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
js AS (
  SELECT *,
    CASE WHEN json_type(CASE WHEN json_valid(discounts) THEN discounts END) = 'ARRAY' THEN discounts END AS d,
    CASE WHEN json_type(CASE WHEN json_valid(promotions) THEN promotions END) = 'ARRAY' THEN promotions END AS p,
    coalesce(product_name LIKE '%Buy 1%Get 1%' OR product_name LIKE '%Solo Meal%+%' OR sku LIKE 'BND%', false) AS bundle_like
  FROM dl
),
ln AS (
  SELECT *,
    coalesce(try_cast(json_extract_string(d, '$[0].discount_amount') AS DOUBLE), 0)
      + coalesce(try_cast(json_extract_string(p, '$[0].promotion_amount') AS DOUBLE), 0) AS s1,
    coalesce(try_cast(json_extract_string(d, '$[1].discount_amount') AS DOUBLE), 0)
      + coalesce(try_cast(json_extract_string(p, '$[1].promotion_amount') AS DOUBLE), 0) AS s2,
    coalesce(try_cast(json_extract_string(d, '$[2].discount_amount') AS DOUBLE), 0)
      + coalesce(try_cast(json_extract_string(p, '$[2].promotion_amount') AS DOUBLE), 0) AS s3,
    coalesce(try_cast(json_extract_string(d, '$[2].discount_famount') AS DOUBLE), 0)
      + coalesce(try_cast(json_extract_string(p, '$[2].promotion_amount') AS DOUBLE), 0) AS s3p,
    coalesce(list_sum([coalesce(try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE), 0)
                       FOR x IN coalesce(json_transform(d, '["JSON"]'), [])]), 0)
    + coalesce(list_sum([coalesce(try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE), 0)
                         FOR x IN coalesce(json_transform(p, '["JSON"]'), [])]), 0) AS promo_total,
    [{'discount_name': json_extract_string(x, '$.discount_name'),
      'discount_amount': try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE),
      'promotion_name': json_extract_string(x, '$.promotion_name'),
      'promotion_type': json_extract_string(x, '$.promotion_type'),
      'promotion_amount': try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE)}
     FOR x IN coalesce(json_transform(p, '["JSON"]'), [])] AS norm_p,
    [{'discount_name': json_extract_string(x, '$.discount_name'),
      'discount_amount': try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE),
      'promotion_name': json_extract_string(x, '$.promotion_name'),
      'promotion_type': json_extract_string(x, '$.promotion_type'),
      'promotion_amount': try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE)}
     FOR x IN coalesce(json_transform(d, '["JSON"]'), [])] AS norm_d,
    product_modifier_id IS NOT NULL AS is_modifier,
    product_modifier_id IS NULL AND bundle_like AS is_bundle,
    product_modifier_id IS NULL AND NOT bundle_like AS is_product
  FROM js
),
wsum AS (SELECT order_id, sum(tax_amount) AS ts, sum(additional_charge) AS cs FROM dl GROUP BY order_id),
pr AS (
  SELECT ln.*,
    coalesce(ln.tax_amount / nullif(wsum.ts, 0) * cur.total_tax_amount, 0) AS tax_p,
    coalesce(ln.additional_charge / nullif(wsum.cs, 0) * cur.total_additional_final_amount, 0) AS charge_p
  FROM ln JOIN wsum USING (order_id) LEFT JOIN cur USING (order_id)
),
roll AS (
  SELECT order_id, parent_order_detail_id, sku,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name) AS mod_product_name,
    string_agg(DISTINCT modifier_product_sku, ',' ORDER BY modifier_product_sku) AS mod_sku,
    sum(total_order_amount) AS toa, sum(tax_p) AS tax, sum(charge_p) AS charge, sum(promo_total) AS promo,
    sum(s1) AS s1, sum(s2) AS s2, sum(s3) AS s3
  FROM pr WHERE is_modifier GROUP BY order_id, parent_order_detail_id, sku
),
fold AS (
  SELECT p.order_id, p.product_id, CAST(NULL AS VARCHAR) AS bundle_product_id, p.product_name,
    r.mod_product_name, p.sku, p.quantity,
    coalesce(p.total_order_amount, 0) + coalesce(r.toa, 0) AS toa,
    coalesce(p.tax_p, 0) + coalesce(r.tax, 0) AS tax,
    coalesce(p.charge_p, 0) + coalesce(r.charge, 0) AS charge,
    coalesce(p.promo_total, 0) + coalesce(r.promo, 0) AS promo,
    coalesce(p.s1, 0) + coalesce(r.s1, 0) AS s1, coalesce(p.s2, 0) + coalesce(r.s2, 0) AS s2,
    coalesce(p.s3p, 0) + coalesce(r.s3, 0) AS s3,
    p.tax_percentage, p.base_price, p.norm_p AS i_promotions, p.norm_d AS i_discounts
  FROM pr p LEFT JOIN roll r
    ON p.order_id = r.order_id AND p.sku = r.sku AND p.order_detail_id = r.parent_order_detail_id
  WHERE p.is_product
),
comp AS (
  SELECT l.*, l.quantity / nullif(sum(l.quantity) OVER (PARTITION BY l.parent_order_detail_id), 0) AS share
  FROM pr l WHERE l.parent_order_detail_id IN (SELECT order_detail_id FROM pr WHERE is_bundle)
),
bundle_promos AS (
  SELECT order_detail_id,
    list({'discount_name': NULL::VARCHAR, 'discount_amount': NULL::DOUBLE, 'promotion_name': name,
          'promotion_type': ptype, 'promotion_amount': amount} ORDER BY first_pos) AS regrouped
  FROM (
    SELECT order_detail_id, name, ptype, min(pos) AS first_pos, sum(amount) AS amount
    FROM (
      SELECT b.order_detail_id, g.pos,
        CASE WHEN g.e.promotion_name = 'GoFood Promotion' THEN b.product_name ELSE g.e.promotion_name END AS name,
        g.e.promotion_type AS ptype, g.e.promotion_amount AS amount
      FROM pr b, (SELECT unnest(b.norm_p) AS e, unnest(range(len(b.norm_p))) AS pos) g
      WHERE b.is_bundle
    ) GROUP BY ALL
  ) GROUP BY order_detail_id
),
expanded AS (
  SELECT b.order_id, b.product_id, b.product_id AS bundle_product_id,
    coalesce(c.product_name, b.product_name) AS product_name, b.product_name AS mod_product_name,
    coalesce(c.modifier_product_sku, b.sku) AS sku, coalesce(c.quantity, b.quantity) AS quantity,
    coalesce(c.total_order_amount, 0) + coalesce(c.share * b.total_order_amount, 0) AS toa,
    coalesce(c.tax_p, 0) + coalesce(c.share * b.tax_p, 0) AS tax,
    coalesce(c.charge_p, 0) + coalesce(c.share * b.charge_p, 0) AS charge,
    coalesce(c.promo_total, 0) + coalesce(c.share * b.promo_total, 0) AS promo,
    coalesce(c.s1, 0) + coalesce(c.share * b.s1, 0) AS s1,
    coalesce(c.s2, 0) + coalesce(c.share * b.s2, 0) AS s2,
    coalesce(c.s3, 0) + coalesce(c.share * b.s3p, 0) AS s3,
    b.tax_percentage, b.base_price, coalesce(bp.regrouped, []) AS i_promotions, b.norm_d AS i_discounts
  FROM pr b LEFT JOIN comp c ON b.order_detail_id = c.parent_order_detail_id
  LEFT JOIN bundle_promos bp ON bp.order_detail_id = b.order_detail_id
  WHERE b.is_bundle
),
base AS (SELECT * FROM fold UNION ALL BY NAME SELECT * FROM expanded),
bag AS (
  SELECT order_id, CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS VARCHAR) AS bundle_product_id,
    'Small Paper Bag' AS product_name, CAST(NULL AS VARCHAR) AS mod_product_name, 'OTH0019' AS sku,
    CAST(1.0 AS DOUBLE) AS quantity, sum(charge) AS toa, CAST(0.0 AS DOUBLE) AS tax, CAST(0.0 AS DOUBLE) AS promo,
    CAST(NULL AS DOUBLE) AS s1, CAST(NULL AS DOUBLE) AS s2, CAST(NULL AS DOUBLE) AS s3,
    max(tax_percentage) AS tax_percentage, sum(charge) AS base_price, NULL AS i_promotions, NULL AS i_discounts
  FROM base GROUP BY order_id
),
item_rows AS (
  SELECT * EXCLUDE (charge, tax), tax AS item_tax FROM base
  UNION ALL BY NAME SELECT * EXCLUDE (tax), tax AS item_tax FROM bag
),
line_names AS (
  SELECT order_id, list(name ORDER BY name NULLS FIRST) AS names
  FROM (
    SELECT order_id, coalesce(e.promotion_name, e.discount_name) AS name
    FROM (SELECT order_id, unnest(list_concat(i_promotions, i_discounts)) AS e FROM base)
    GROUP BY ALL
  ) GROUP BY order_id
),
adj AS (
  SELECT order_id, channel, channel_detail,
    [{'name': coalesce(json_extract_string(x, '$.discount_name'), json_extract_string(x, '$.promotion_name')),
      'amount': coalesce(try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE),
                         try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE), 0)}
     FOR x IN list_concat(
       coalesce(json_transform(CASE WHEN json_type(CASE WHEN json_valid(discounts) THEN discounts END) = 'ARRAY' THEN discounts END, '["JSON"]'), []),
       coalesce(json_transform(CASE WHEN json_type(CASE WHEN json_valid(promotions) THEN promotions END) = 'ARRAY' THEN promotions END, '["JSON"]'), []))] AS t
  FROM cur
),
op AS (
  SELECT a.order_id,
    coalesce(CASE WHEN g THEN n.names[1] END, t[1].name) AS promoName1,
    coalesce(CASE WHEN g THEN n.names[2] END, t[2].name) AS promoName2,
    coalesce(CASE WHEN g THEN n.names[3] END, t[2].name) AS promoName3,
    t[1].amount AS promoValue1, t[2].amount AS promoValue2, t[3].amount AS promoValue3,
    list_sum([x.amount FOR x IN t]) AS G
  FROM (SELECT *, coalesce(channel = 'food_delivery' AND channel_detail = 'gofood', false) AS g FROM adj) a
  LEFT JOIN line_names n ON a.order_id = n.order_id
  WHERE len(t) > 0
),
bag_rows AS (
  SELECT order_id, sum(charge) AS c, max(tax_percentage) AS top_rate, max(tax_percentage / 100) AS top_share
  FROM base GROUP BY order_id
)
SELECT order_id, 'Small Paper Bag' AS product_name, 'OTH0019' AS sku, CAST(1.0 AS DOUBLE) AS quantity, c AS subtotal,
  c AS total_order_amount, c * top_share AS tax_amount_include, top_rate AS tax_percentage, c AS base_price
FROM bag_rows
