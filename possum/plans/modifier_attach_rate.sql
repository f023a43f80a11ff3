-- Modifier attach rate and modifier money per product SKU.
WITH dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
p AS (SELECT * FROM dl WHERE product_modifier_id IS NULL
        AND NOT coalesce(product_name LIKE '%Buy 1%Get 1%' OR product_name LIKE '%Solo Meal%+%' OR sku LIKE 'BND%', false)),
m AS (SELECT parent_order_detail_id, count(*) AS n, sum(total_order_amount) AS amt FROM dl
      WHERE product_modifier_id IS NOT NULL GROUP BY parent_order_detail_id),
g AS (SELECT p.sku, count(*) AS product_lines, count(*) FILTER (WHERE m.n > 0) AS with_modifier,
        CAST(coalesce(sum(m.n), 0) AS BIGINT) AS modifier_lines, coalesce(sum(m.amt), 0) AS modifier_amount
      FROM p LEFT JOIN m ON p.order_detail_id = m.parent_order_detail_id GROUP BY p.sku)
SELECT sku, product_lines, with_modifier, with_modifier / product_lines AS attach_rate, modifier_lines, modifier_amount FROM g
