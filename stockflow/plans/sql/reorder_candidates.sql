-- Active products selling in the last 28 days with fewer than 10 active units.
WITH u AS (SELECT product_id, SUM(quantity) AS active_units FROM stock_lots
           WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' GROUP BY product_id),
r AS (SELECT product_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM sale_events)
      WHERE sold_at >= TIMESTAMP '2024-11-03 00:00:00' AND sold_at < TIMESTAMP '2024-12-01 00:00:00' GROUP BY product_id)
SELECT p.product_id, CAST(COALESCE(u.active_units, 0) AS BIGINT) AS active_units, CAST(r.units AS BIGINT) AS units_28d
FROM products p LEFT JOIN u USING (product_id) JOIN r USING (product_id)
WHERE lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'active' AND COALESCE(u.active_units, 0) < 10 AND r.units > 0
