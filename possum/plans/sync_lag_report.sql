-- Export lag per outlet over all order rows.
WITH l AS (
  SELECT outlet_id, CAST(floor((epoch_us(synced_at) - epoch_us(coalesce(closed_date, order_date))) / 60000000.0) AS BIGINT) AS lag
  FROM pos_orders WHERE order_date IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY outlet_id ORDER BY lag) AS pos, count(*) OVER (PARTITION BY outlet_id) AS n FROM l)
SELECT outlet_id, count(*) AS rows, count(*) FILTER (WHERE lag > 1440) AS late_rows, max(lag) AS max_lag_minutes,
  max(lag) FILTER (WHERE pos = ceil(n / 2)) AS median_lag_minutes
FROM r GROUP BY outlet_id
