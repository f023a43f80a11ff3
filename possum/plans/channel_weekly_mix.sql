-- Orders and value per ISO week, order type, delivery method and payment status.
WITH cur AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) = 1
),
fj AS (
  SELECT *,
    CASE WHEN json_type(CASE WHEN json_valid(transactions) THEN transactions END) = 'ARRAY' THEN transactions END AS tx,
    CASE WHEN json_type(CASE WHEN json_valid(order_details) THEN order_details END) = 'ARRAY' THEN order_details END AS od,
    (order_date AT TIME ZONE 'UTC') AS local_ts
  FROM cur
),
fact AS (
  SELECT order_id AS refId, outlet_id AS storeId, customer_id AS customerRefId, order_date AS createdAt,
    CAST(local_ts AS DATE) AS localDate, strftime(CAST(local_ts AS DATE), '%Y-%m') AS localMonth,
    printf('%04d-%02d', isoyear(CAST(local_ts AS DATE)), week(CAST(local_ts AS DATE))) AS localWeek,
    hour(local_ts) AS utc_hour, isodow(CAST(local_ts AS DATE)) AS iso_weekday,
    CASE WHEN lower(channel_detail || order_type) LIKE '%grabfood%' THEN 'GrabFood - Delivery'
         WHEN lower(channel_detail || order_type) LIKE '%shopeefood%' THEN 'ShopeeFood - Delivery'
         WHEN lower(channel_detail || order_type) LIKE '%gofood%' THEN 'GoFood - Delivery'
         ELSE json_extract_string(tx, '$[0].payment_type_name') END AS paymentMethod1,
    CASE WHEN lower(discounts) LIKE '%wastage%' THEN 'Wastage'
         WHEN lower(discounts) LIKE '%barista%meal%' THEN 'Barista Drink & Snack (100%)'
         WHEN lower(channel_detail || order_type) LIKE '%grabfood%' THEN 'GrabFood - Delivery'
         WHEN lower(channel_detail || order_type) LIKE '%shopeefood%' THEN 'ShopeeFood - Delivery'
         WHEN lower(channel_detail || order_type) LIKE '%gofood%' THEN 'GoFood - Delivery'
         ELSE json_extract_string(tx, '$[0].payment_type_name') END AS paymentMethod,
    CASE WHEN lower(order_type) LIKE '%delivery%' THEN 'Delivery' ELSE 'Pick Up' END AS deliveryMethod,
    CASE WHEN lower(channel_detail || order_type) LIKE '%grabfood%' OR lower(channel_detail || order_type) LIKE '%shopeefood%'
           OR lower(channel_detail || order_type) LIKE '%gofood%' THEN 'Delivery' ELSE 'Offline' END AS orderType,
    total_order_amount + total_tax_amount + total_additional_final_amount AS subTotal,
    CASE WHEN channel_detail = 'gofood' THEN (total_discount_amount + total_promotion_amount) * 1.11
         ELSE total_discount_amount + total_promotion_amount END AS discount,
    CASE WHEN channel_detail = 'gofood'
         THEN total_order_amount - coalesce((total_discount_amount + total_promotion_amount) * 1.11, 0)
              + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0)
         ELSE total_order_amount - (coalesce(total_discount_amount, 0) + coalesce(total_promotion_amount, 0))
              + coalesce(total_additional_final_amount, 0) + coalesce(total_tax_amount, 0) END AS total,
    total_tax_amount AS tax,
    CASE WHEN status = 'cancelled' THEN 'CANCELLED' ELSE 'COMPLETED' END AS paymentStatus,
    CASE WHEN json_array_length(od) > 0 THEN CAST(json_array_length(od) AS BIGINT) END AS items_qty,
    CASE WHEN json_array_length(od) > 0 THEN CAST(len([x FOR x IN json_transform(od, '["JSON"]')
         IF json_extract_string(x, '$.product_type') LIKE '%Food%']) AS BIGINT) END AS food_qty
  FROM fj
),
done AS (SELECT * FROM fact WHERE paymentStatus = 'COMPLETED')
SELECT localWeek, orderType, deliveryMethod, paymentStatus, count(*) AS orders, sum(total) AS total
FROM fact GROUP BY ALL
