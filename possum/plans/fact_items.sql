-- The item fact: one row per sold product, bundle component or bag charge of a current order.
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
hdr AS (
  SELECT c.*, op.promoName1, op.promoName2, op.promoName3, op.promoValue1, op.promoValue2, op.promoValue3, op.G,
    CASE WHEN json_type(CASE WHEN json_valid(c.transactions) THEN c.transactions END) = 'ARRAY' THEN c.transactions END AS tx,
    lower(c.channel_detail || c.order_type) AS s, c.order_date AT TIME ZONE 'UTC' AS lt
  FROM cur c LEFT JOIN op ON c.order_id = op.order_id
),
h AS (
  SELECT order_id AS refId, order_reference AS invoiceNumber, outlet_id AS storeId, customer_id AS customerRefId,
    customer_phone_number AS phoneNumber,
    CASE WHEN s LIKE '%grabfood%' THEN 'GrabFood - Delivery' WHEN s LIKE '%shopeefood%' THEN 'ShopeeFood - Delivery'
         WHEN s LIKE '%gofood%' THEN 'GoFood - Delivery' ELSE json_extract_string(tx, '$[0].payment_type_name') END AS paymentMethod1,
    json_extract_string(tx, '$[1].payment_type_name') AS paymentMethod2,
    json_extract_string(tx, '$[2].payment_type_name') AS paymentMethod3,
    try_cast(json_extract_string(tx, '$[0].amount') AS DOUBLE) AS paymentMethod1_amount,
    try_cast(json_extract_string(tx, '$[1].amount') AS DOUBLE) AS paymentMethod2_amount,
    try_cast(json_extract_string(tx, '$[2].amount') AS DOUBLE) AS paymentMethod3_amount,
    CASE WHEN lower(discounts) LIKE '%wastage%' THEN 'Wastage'
         WHEN lower(discounts) LIKE '%barista%meal%' THEN 'Barista Drink & Snack (100%)'
         WHEN s LIKE '%grabfood%' THEN 'GrabFood - Delivery' WHEN s LIKE '%shopeefood%' THEN 'ShopeeFood - Delivery'
         WHEN s LIKE '%gofood%' THEN 'GoFood - Delivery' ELSE json_extract_string(tx, '$[0].payment_type_name') END AS paymentMethod,
    CASE WHEN lower(order_type) LIKE '%delivery%' THEN 'Delivery' ELSE 'Pick Up' END AS deliveryMethod,
    order_date AS createdAt, lt AS localTime, CAST(lt AS DATE) AS localDate, strftime(CAST(lt AS DATE), '%Y-%m') AS localMonth,
    printf('%04d-%02d', isoyear(CAST(lt AS DATE)), week(CAST(lt AS DATE))) AS localWeek,
    total_order_amount + total_tax_amount + total_additional_final_amount AS subTotal,
    CASE WHEN channel_detail = 'gofood' THEN G ELSE total_discount_amount + total_promotion_amount END AS discount,
    CASE WHEN channel_detail = 'gofood'
         THEN total_order_amount - coalesce(G, 0) + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0)
         ELSE total_order_amount - (coalesce(total_discount_amount, 0) + coalesce(total_promotion_amount, 0))
              + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0) END AS total,
    total_tax_amount AS tax, upper(status) AS orderStatus, CAST(subtotal AS DOUBLE) AS nettSales, CAST(0.0 AS DOUBLE) AS refund,
    'IDR' AS currency, 'N' AS useFlashPoint, CAST(0.0 AS DOUBLE) AS flashPointAmountPaid, subtotal AS localCurrencyAmountPaid,
    order_reference AS orderNumber,
    CASE WHEN lower(status) = 'cancelled' OR upper(payment_status) = 'REFUNDED' THEN 'CANCELLED' ELSE 'COMPLETED' END AS paymentStatus,
    CAST(NULL AS VARCHAR) AS customerName, customer_email AS customerEmail, outlet_name AS storeName,
    outlet_name AS storeNameInternal, outlet_id AS sh_storeId,
    CASE WHEN lower(order_type) LIKE '%grabfood%' OR lower(channel_detail) LIKE '%grabfood%'
           OR lower(order_type) LIKE '%shopeefood%' OR lower(channel_detail) LIKE '%shopeefood%'
           OR lower(order_type) LIKE '%gofood%' OR lower(channel_detail) LIKE '%gofood%' THEN 'Delivery' ELSE 'Offline' END AS orderType,
    promoName1, promoName2, promoName3, promoValue1, promoValue2, promoValue3,
    lt AS created_1, closed_date AT TIME ZONE 'UTC' AS closed_ntz, CAST(total_shipping_amount AS DOUBLE) AS delivery_fee
  FROM hdr
),
m AS (SELECT sic FROM product_master WHERE country = 'ID'),
j AS (
  SELECT h.*, r.*, lower(r.mod_product_name) AS lt_text, lower(r.sku) AS lt_sku
  FROM item_rows r JOIN h ON r.order_id = h.refId LEFT JOIN m ON left(r.sku, 7) = m.sic
),
v AS (
  SELECT *,
    nullif(regexp_extract(lt_sku, '-(iced|hot)-', 1), '') AS v_temp_sku,
    nullif(regexp_extract(lt_text, '(iced|hot|whole bean|fine grind)', 1), '') AS v_temp,
    nullif(regexp_extract(lt_text, '(without ice|less ice|regular ice|extra ice|separate ice|ice)', 1), '') AS v_ice,
    nullif(regexp_extract(lt_text, '(small|regular|large)', 1), '') AS v_size,
    nullif(regexp_extract(lt_text, '(fresh milk|oat milk|almond milk|soy milk|coconut milk|nonfat milk)', 1), '') AS v_milk,
    nullif(regexp_extract(lt_text, '(less sugar|normal sugar|more sugar|no sugar)', 1), '') AS v_sugar,
    nullif(regexp_extract(lt_text, '(vanilla syrup|caramel syrup|honey syrup|aren syrup|butterscotch syrup)', 1), '') AS v_syrup,
    nullif(regexp_extract(lt_text, '(1 shot|2 shots|extra shot)', 1), '') AS v_shot,
    nullif(regexp_extract(lt_text, '(oreo|whipped cream|caramel sauce|boba)', 1), '') AS v_top,
    nullif(regexp_extract(lt_text, '(arabica|robusta|blend)', 1), '') AS v_bean,
    nullif(regexp_extract(lt_text, '(salted foam|cheese foam|seasalt foam)', 1), '') AS v_foam,
    nullif(regexp_extract(lt_text, '(vanilla|caramel|honey|no flavour)', 1), '') AS v_flav
  FROM j
)
SELECT refId, invoiceNumber, storeId, customerRefId, phoneNumber, paymentMethod1, paymentMethod2, paymentMethod3,
  paymentMethod1_amount, paymentMethod2_amount, paymentMethod3_amount, paymentMethod, deliveryMethod,
  createdAt, localTime, localDate, localMonth, localWeek, subTotal, discount, total, tax, orderStatus, nettSales,
  refund, currency, useFlashPoint, flashPointAmountPaid, localCurrencyAmountPaid, orderNumber, paymentStatus,
  customerName, customerEmail, storeName, storeNameInternal, sh_storeId, orderType,
  promoName1, promoName2, promoName3, promoValue1, promoValue2, promoValue3,
  product_id AS storehub_productId, product_id AS flashapp_productId, left(sku, 7) AS storehubSKU,
  product_name AS flashAppProductName, product_name AS globalProductName, left(sku, 7) AS sic,
  CAST(NULL AS VARCHAR) AS sic_category_1, CAST(NULL AS VARCHAR) AS sic_category_2, CAST(NULL AS VARCHAR) AS sic_category_3,
  CAST(NULL AS BOOLEAN) AS cupitem, quantity AS items_quantity,
  toa - promo - item_tax AS items_total, toa + item_tax AS items_subTotal, item_tax AS items_tax,
  regexp_replace(CAST(tax_percentage AS VARCHAR), '\.0$', '') AS items_taxCode, promo AS items_discount,
  base_price AS items_unitPrice,
  coalesce(i_discounts[1].discount_name, i_promotions[1].promotion_name) AS items_promoName1,
  coalesce(i_discounts[2].discount_name, i_promotions[2].promotion_name) AS items_promoName2,
  coalesce(i_discounts[3].discount_name, i_promotions[3].promotion_name) AS items_promoName3,
  s1 AS items_promoValue1, s2 AS items_promoValue2, s3 AS items_promoValue3,
  created_1, CAST(NULL AS TIMESTAMP) AS paid_2, closed_ntz AS processed_3, closed_ntz AS completed_4,
  CAST(NULL AS TIMESTAMP) AS picked_up_5, 'POS' AS userPlatform,
  coalesce(CASE WHEN mod_product_name LIKE '%ICED/%' THEN 'Iced' END,
           upper(v_temp_sku[1]) || v_temp_sku[2:],
           array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_temp, ' ')], ' ')) AS variantAvailablein,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_ice, ' ')], ' ') AS variantIce,
  coalesce(CASE WHEN lt_sku LIKE '%-s' THEN 'Small' WHEN lt_sku LIKE '%-r' THEN 'Regular' WHEN lt_sku LIKE '%-l' THEN 'Large' END,
           array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_size, ' ')], ' ')) AS variantSize,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_milk, ' ')], ' ') AS variantMilkType,
  coalesce(CASE WHEN lt_text LIKE '%less sweet%' THEN 'Less Sugar' WHEN lt_text LIKE '%normal sweet%' THEN 'Normal Sugar'
                WHEN lt_text LIKE '%extra sweet%' THEN 'More Sugar' END,
           array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_sugar, ' ')], ' ')) AS variantSugarLevel,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_syrup, ' ')], ' ') AS variantExtraSyrup,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_shot, ' ')], ' ') AS variantExtraShot,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_top, ' ')], ' ') AS variantTopping,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_bean, ' ')], ' ') AS variantBean,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_foam, ' ')], ' ') AS variantFoam,
  array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(v_flav, ' ')], ' ') AS variantFlavour,
  delivery_fee AS items_deliveryFee, CAST(NULL AS DOUBLE) AS items_smallOrderFee,
  CAST(NULL AS DOUBLE) AS items_deliveryDiscountFee, CAST(NULL AS DOUBLE) AS items_orderAmount,
  CAST(NULL AS TIMESTAMP) AS estimated_pickup_time, CAST(NULL AS VARCHAR) AS appVersionName,
  CAST(NULL AS VARCHAR) AS appVersionCode, CAST(NULL AS VARCHAR) AS financestoreid,
  CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS long, bundle_product_id AS bundleItemId,
  CAST(NULL AS DOUBLE) AS flashValuePaid
FROM v
