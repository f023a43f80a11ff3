-- Support, confidence and lift of SKU-prefix pairs bought together in at least 20 orders.
WITH items AS (
  SELECT DISTINCT order_id, left(sku, 7) AS item
  FROM (SELECT DISTINCT ON (order_detail_id) * FROM pos_order_lines)
  WHERE product_modifier_id IS NULL AND sku IS NOT NULL
),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM items),
single AS (SELECT item, count(*) AS cnt FROM items GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.item <> b.item
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT p.item_a, p.item_b, p.together, p.together / n.baskets AS support, p.together / sa.cnt AS confidence,
  (p.together / sa.cnt) / (sb.cnt / n.baskets) AS lift
FROM pairs p CROSS JOIN n JOIN single sa ON sa.item = p.item_a JOIN single sb ON sb.item = p.item_b
