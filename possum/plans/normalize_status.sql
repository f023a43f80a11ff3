-- Upper-cased status and both payment-status variants of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
)
SELECT order_id, upper(status) AS orderStatus,
  CASE WHEN status = 'cancelled' THEN 'CANCELLED' ELSE 'COMPLETED' END AS paymentStatus_order,
  CASE WHEN lower(status) = 'cancelled' OR upper(payment_status) = 'REFUNDED'
       THEN 'CANCELLED' ELSE 'COMPLETED' END AS paymentStatus_item
FROM cur
