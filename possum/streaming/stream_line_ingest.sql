-- One row per distinct line id after the whole line export has streamed in.
SELECT order_detail_id, order_id, parent_order_detail_id, sku, quantity, total_order_amount
FROM (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines WHERE order_detail_id IS NOT NULL)
