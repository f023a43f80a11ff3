-- UTC calendar keys of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
utc AS (SELECT order_id, order_date, order_date AT TIME ZONE 'UTC' AS t FROM cur)
SELECT order_id, order_date AS createdAt, t AS localTime, CAST(t AS DATE) AS localDate,
  strftime(CAST(t AS DATE), '%Y-%m') AS localMonth,
  printf('%04d-%02d', isoyear(CAST(t AS DATE)), week(CAST(t AS DATE))) AS localWeek
FROM utc
