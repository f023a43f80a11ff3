-- Rule violations per source table and rule.
WITH ov AS (
  SELECT 'pos_orders' AS table_name, count(*) AS checked_rows,
    count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
    count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
    count(*) FILTER (WHERE order_details IS NOT NULL AND NOT coalesce(json_valid(order_details) AND json_type(CASE WHEN json_valid(order_details) THEN order_details END) = 'ARRAY', false)) AS bad_order_details,
    count(*) FILTER (WHERE transactions IS NOT NULL AND NOT coalesce(json_valid(transactions) AND json_type(CASE WHEN json_valid(transactions) THEN transactions END) = 'ARRAY', false)) AS bad_transactions,
    (SELECT count(*) FROM pos_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_orders)) AS repeated_row,
    count(*) FILTER (WHERE outlet_id IS NULL) AS null_outlet_id
  FROM pos_orders
),
lv AS (
  SELECT 'pos_order_lines' AS table_name, count(*) AS checked_rows,
    count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
    count(*) FILTER (WHERE order_detail_id IS NULL) AS null_order_detail_id,
    count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM pos_orders WHERE order_id IS NOT NULL)) AS orphan_line,
    (SELECT count(*) FROM pos_order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_order_lines)) AS repeated_row,
    count(*) FILTER (WHERE discounts IS NOT NULL AND NOT coalesce(json_valid(discounts) AND json_type(CASE WHEN json_valid(discounts) THEN discounts END) = 'ARRAY', false)) AS bad_discounts
  FROM pos_order_lines
),
mv AS (
  SELECT 'product_master' AS table_name, count(*) AS checked_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT country, sic FROM product_master)) AS repeated_sic
  FROM product_master
)
SELECT table_name, 'null_order_id' AS rule, null_order_id AS bad_rows, checked_rows FROM ov
UNION ALL SELECT table_name, 'null_order_date', null_order_date, checked_rows FROM ov
UNION ALL SELECT table_name, 'bad_order_details', bad_order_details, checked_rows FROM ov
UNION ALL SELECT table_name, 'bad_transactions', bad_transactions, checked_rows FROM ov
UNION ALL SELECT table_name, 'repeated_row', repeated_row, checked_rows FROM ov
UNION ALL SELECT table_name, 'null_outlet_id', null_outlet_id, checked_rows FROM ov
UNION ALL SELECT table_name, 'null_order_id', null_order_id, checked_rows FROM lv
UNION ALL SELECT table_name, 'null_order_detail_id', null_order_detail_id, checked_rows FROM lv
UNION ALL SELECT table_name, 'orphan_line', orphan_line, checked_rows FROM lv
UNION ALL SELECT table_name, 'repeated_row', repeated_row, checked_rows FROM lv
UNION ALL SELECT table_name, 'bad_discounts', bad_discounts, checked_rows FROM lv
UNION ALL SELECT table_name, 'repeated_sic', repeated_sic, checked_rows FROM mv
