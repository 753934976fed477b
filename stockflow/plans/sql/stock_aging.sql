-- Purchases that each product's active stock comes from, newest first.
WITH stock AS (SELECT product_id, sum(quantity) AS units FROM stock_lots WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' GROUP BY product_id HAVING sum(quantity) > 0),
p AS (SELECT m.product_id, movement_id, moved_at, quantity_change AS q, s.units AS stock,
             sum(quantity_change) OVER w AS upto, row_number() OVER w AS layer
      FROM stock_movements m JOIN stock s USING (product_id)
      WHERE lower(regexp_replace(movement_type, '^\s+|\s+$', '', 'g')) = 'purchase' AND quantity_change > 0
      WINDOW w AS (PARTITION BY m.product_id ORDER BY moved_at DESC NULLS LAST, movement_id DESC))
SELECT product_id, layer, movement_id, moved_at, least(q, stock - (upto - q))::BIGINT AS units FROM p WHERE upto - q < stock
UNION ALL
SELECT s.product_id, count(p.q) + 1, NULL, NULL, (s.units - coalesce(sum(p.q), 0))::BIGINT
FROM stock s LEFT JOIN p USING (product_id) GROUP BY s.product_id, s.units HAVING s.units > coalesce(sum(p.q), 0)
