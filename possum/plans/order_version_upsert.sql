-- Current state of every order: values of its newest version, first sync and number of versions.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) AS rk,
    min(synced_at) OVER (PARTITION BY order_id) AS first_synced_at,
    count(DISTINCT synced_at) OVER (PARTITION BY order_id) AS versions
  FROM pos_orders WHERE order_id IS NOT NULL
)
SELECT order_id, synced_at, first_synced_at, CAST(versions AS BIGINT) AS versions, status, payment_status,
  closed_date, total_amount
FROM v WHERE rk = 1
