-- Primary and reporting payment method of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
valid AS (
  SELECT *, CASE WHEN json_valid(transactions) THEN transactions END AS tx_text FROM cur
),
arrays AS (
  SELECT *, CASE WHEN json_type(tx_text) = 'ARRAY' THEN tx_text END AS tx FROM valid
),
labelled AS (
  SELECT order_id, lower(discounts) AS d,
    CASE
      WHEN lower(channel_detail || order_type) LIKE '%grabfood%' THEN 'GrabFood - Delivery'
      WHEN lower(channel_detail || order_type) LIKE '%shopeefood%' THEN 'ShopeeFood - Delivery'
      WHEN lower(channel_detail || order_type) LIKE '%gofood%' THEN 'GoFood - Delivery'
      ELSE json_extract_string(tx, '$[0].payment_type_name')
    END AS paymentMethod1
  FROM arrays
)
SELECT order_id, paymentMethod1,
  CASE
    WHEN d LIKE '%wastage%' THEN 'Wastage'
    WHEN d LIKE '%barista%meal%' THEN 'Barista Drink & Snack (100%)'
    ELSE paymentMethod1
  END AS paymentMethod
FROM labelled
