-- First three payments, first transaction id and first embedded line id of each current order.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
valid AS (
  SELECT *, CASE WHEN json_valid(transactions) THEN transactions END AS tx_text,
    CASE WHEN json_valid(order_details) THEN order_details END AS od_text
  FROM cur
),
arrays AS (
  SELECT *, CASE WHEN json_type(tx_text) = 'ARRAY' THEN tx_text END AS tx,
    CASE WHEN json_type(od_text) = 'ARRAY' THEN od_text END AS od
  FROM valid
)
SELECT order_id,
  json_extract_string(tx, '$[0].payment_type_name') AS paymentMethod1_name,
  json_extract_string(tx, '$[1].payment_type_name') AS paymentMethod2,
  json_extract_string(tx, '$[2].payment_type_name') AS paymentMethod3,
  try_cast(json_extract_string(tx, '$[0].amount') AS DOUBLE) AS paymentMethod1_amount,
  try_cast(json_extract_string(tx, '$[1].amount') AS DOUBLE) AS paymentMethod2_amount,
  try_cast(json_extract_string(tx, '$[2].amount') AS DOUBLE) AS paymentMethod3_amount,
  json_extract_string(tx, '$[0].transaction_id') AS trx_numbers,
  json_extract_string(od, '$[0].order_detail_id') AS orderNumber
FROM arrays
