-- Daily outlet orders and amounts over rows that reached the export within two days.
WITH on_time AS (
  SELECT * FROM pos_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    AND epoch_us(synced_at) - epoch_us(order_date) <= CAST(172800000000 AS BIGINT)
),
latest AS (
  SELECT * FROM on_time QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
)
SELECT outlet_id, CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS order_day, count(*) AS orders, sum(total_amount) AS amount
FROM latest GROUP BY ALL
