-- Order subtotal, discount, total and tax in both fact variants for each current order.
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
  SELECT *,
    list_concat(coalesce(json_transform(CASE WHEN json_type(d_text) = 'ARRAY' THEN d_text END, '["JSON"]'), []),
                coalesce(json_transform(CASE WHEN json_type(p_text) = 'ARRAY' THEN p_text END, '["JSON"]'), [])) AS es
  FROM valid
),
g AS (
  SELECT *, CASE WHEN len(es) > 0 THEN list_sum([coalesce(try_cast(json_extract_string(x, '$.discount_amount') AS DOUBLE),
      try_cast(json_extract_string(x, '$.promotion_amount') AS DOUBLE), 0) FOR x IN es]) END AS G
  FROM arrays
)
SELECT order_id,
  total_order_amount + total_tax_amount + total_additional_final_amount AS subTotal,
  CASE WHEN channel_detail = 'gofood' THEN (total_discount_amount + total_promotion_amount) * 1.11
       ELSE total_discount_amount + total_promotion_amount END AS discount_order,
  CASE WHEN channel_detail = 'gofood'
       THEN total_order_amount - coalesce((total_discount_amount + total_promotion_amount) * 1.11, 0)
            + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0)
       ELSE total_order_amount - (coalesce(total_discount_amount, 0) + coalesce(total_promotion_amount, 0))
            + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0) END AS total_order,
  CASE WHEN channel_detail = 'gofood' THEN G ELSE total_discount_amount + total_promotion_amount END AS discount_item,
  CASE WHEN channel_detail = 'gofood'
       THEN total_order_amount - coalesce(G, 0) + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0)
       ELSE total_order_amount - (coalesce(total_discount_amount, 0) + coalesce(total_promotion_amount, 0))
            + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0) END AS total_item,
  total_tax_amount AS tax
FROM g
