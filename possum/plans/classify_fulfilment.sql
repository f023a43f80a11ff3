-- Delivery method and both order-type labels of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
)
SELECT order_id,
  CASE WHEN lower(order_type) LIKE '%delivery%' THEN 'Delivery' ELSE 'Pick Up' END AS deliveryMethod,
  CASE WHEN lower(channel_detail || order_type) LIKE '%grabfood%'
         OR lower(channel_detail || order_type) LIKE '%shopeefood%'
         OR lower(channel_detail || order_type) LIKE '%gofood%' THEN 'Delivery' ELSE 'Offline' END AS orderType_order,
  CASE WHEN lower(order_type) LIKE '%grabfood%' OR lower(channel_detail) LIKE '%grabfood%'
         OR lower(order_type) LIKE '%shopeefood%' OR lower(channel_detail) LIKE '%shopeefood%'
         OR lower(order_type) LIKE '%gofood%' OR lower(channel_detail) LIKE '%gofood%'
       THEN 'Delivery' ELSE 'Offline' END AS orderType_item
FROM cur
