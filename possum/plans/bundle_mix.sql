-- Bundles sold per bundle SKU with components and revenue.
WITH dl AS (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines),
b AS (SELECT * FROM dl WHERE product_modifier_id IS NULL
        AND coalesce(product_name LIKE '%Buy 1%Get 1%' OR product_name LIKE '%Solo Meal%+%' OR sku LIKE 'BND%', false)),
c AS (SELECT parent_order_detail_id, count(*) AS n, sum(quantity) AS units FROM dl
      WHERE parent_order_detail_id IN (SELECT order_detail_id FROM b) GROUP BY parent_order_detail_id)
SELECT b.sku, count(*) AS bundles, count(*) FILTER (WHERE c.n IS NULL) AS childless,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS components, coalesce(sum(c.units), 0) AS component_units,
  sum(b.total_order_amount) AS amount
FROM b LEFT JOIN c ON b.order_detail_id = c.parent_order_detail_id GROUP BY b.sku
