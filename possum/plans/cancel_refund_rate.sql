-- Cancelled and refunded shares of current orders per outlet and month.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
g AS (
  SELECT outlet_id, strftime(CAST(order_date AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS localMonth, count(*) AS orders,
    count(*) FILTER (WHERE lower(status) = 'cancelled') AS cancelled,
    count(*) FILTER (WHERE upper(payment_status) = 'REFUNDED' AND NOT coalesce(lower(status) = 'cancelled', false)) AS refunded
  FROM cur GROUP BY ALL
)
SELECT *, cancelled / orders AS cancel_rate, refunded / orders AS refund_rate FROM g
