-- SKUs on at least one percent of all order lines, with their line counts.
WITH c AS (SELECT sku, count(*) AS n FROM pos_order_lines WHERE sku IS NOT NULL GROUP BY sku)
SELECT sku, CAST(n AS DOUBLE) AS approx_lines FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
