-- First three adjustments, the total of all and the marketplace flag of each current order with adjustments.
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
  SELECT order_id, channel, channel_detail,
    list_concat(coalesce(json_transform(CASE WHEN json_type(d_text) = 'ARRAY' THEN d_text END, '["JSON"]'), []),
                coalesce(json_transform(CASE WHEN json_type(p_text) = 'ARRAY' THEN p_text END, '["JSON"]'), [])) AS es
  FROM valid
),
typed AS (
  SELECT order_id, channel, channel_detail,
    [{'name': coalesce(json_extract_string(x, '$.discount_name'), json_extract_string(x, '$.promotion_name')),
      'amount': coalesce(try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE),
                         try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE), 0)} FOR x IN es] AS t
  FROM arrays WHERE len(es) > 0
)
SELECT order_id,
  t[1].name AS promoName1, t[1].amount AS promoAmount1,
  t[2].name AS promoName2, t[2].amount AS promoAmount2,
  t[3].name AS promoName3, t[3].amount AS promoAmount3,
  list_sum([x.amount FOR x IN t]) AS promoAmountTotal,
  coalesce(channel = 'food_delivery' AND channel_detail = 'gofood', false) AS gofood_flag
FROM typed
