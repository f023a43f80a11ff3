-- The order fact of the current orders, in its reporting columns.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
j AS (
  SELECT *,
    CASE WHEN json_type(CASE WHEN json_valid(transactions) THEN transactions END) = 'ARRAY' THEN transactions END AS tx,
    CASE WHEN json_type(CASE WHEN json_valid(order_details) THEN order_details END) = 'ARRAY' THEN order_details END AS od,
    CASE WHEN json_type(CASE WHEN json_valid(discounts) THEN discounts END) = 'ARRAY' THEN discounts END AS ds,
    lower(channel_detail || order_type) AS s,
    CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS d
  FROM cur
),
k AS (
  SELECT *, CASE WHEN s LIKE '%grabfood%' THEN 'GrabFood - Delivery'
                 WHEN s LIKE '%shopeefood%' THEN 'ShopeeFood - Delivery'
                 WHEN s LIKE '%gofood%' THEN 'GoFood - Delivery'
                 ELSE json_extract_string(tx, '$[0].payment_type_name') END AS pm1
  FROM j
)
SELECT order_id AS refId, order_reference AS invoiceNumber, outlet_id AS storeId, customer_id AS customerRefId,
  pm1 AS paymentMethod1,
  json_extract_string(tx, '$[1].payment_type_name') AS paymentMethod2,
  json_extract_string(tx, '$[2].payment_type_name') AS paymentMethod3,
  try_cast(json_extract_string(tx, '$[0].amount') AS DOUBLE) AS paymentMethod1_amount,
  CASE WHEN lower(discounts) LIKE '%wastage%' THEN 'Wastage'
       WHEN lower(discounts) LIKE '%barista%meal%' THEN 'Barista Drink & Snack (100%)' ELSE pm1 END AS paymentMethod,
  CASE WHEN lower(order_type) LIKE '%delivery%' THEN 'Delivery' ELSE 'Pick Up' END AS deliveryMethod,
  order_date AS createdAt, d AS localDate, strftime(d, '%Y-%m') AS localMonth,
  printf('%04d-%02d', isoyear(d), week(d)) AS localWeek,
  total_order_amount + total_tax_amount + total_additional_final_amount AS subTotal,
  CASE WHEN channel_detail = 'gofood' THEN (total_discount_amount + total_promotion_amount) * 1.11
       ELSE total_discount_amount + total_promotion_amount END AS discount,
  CASE WHEN channel_detail = 'gofood'
       THEN total_order_amount - coalesce((total_discount_amount + total_promotion_amount) * 1.11, 0)
            + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0)
       ELSE total_order_amount - (coalesce(total_discount_amount, 0) + coalesce(total_promotion_amount, 0))
            + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0) END AS total,
  total_tax_amount AS tax, upper(status) AS orderStatus,
  CASE WHEN status = 'cancelled' THEN 'CANCELLED' ELSE 'COMPLETED' END AS paymentStatus,
  total_amount AS nettSales, customer_first_name || ' ' || customer_last_name AS customerName,
  CASE WHEN s LIKE '%grabfood%' OR s LIKE '%shopeefood%' OR s LIKE '%gofood%' THEN 'Delivery' ELSE 'Offline' END AS orderType,
  json_extract_string(ds, '$[0].discount_name') AS promoName1,
  try_cast(json_extract_string(ds, '$[0].discount_amount') AS DOUBLE) AS promoValue1,
  json_extract_string(tx, '$[0].transaction_id') AS trx_numbers,
  CASE WHEN json_array_length(od) > 0 THEN CAST(json_array_length(od) AS BIGINT) END AS items_qty,
  CASE WHEN json_array_length(od) > 0 THEN CAST(len([x FOR x IN json_transform(od, '["JSON"]')
       IF json_extract_string(x, '$.product_type') LIKE '%Food%']) AS BIGINT) END AS food_qty
FROM k
