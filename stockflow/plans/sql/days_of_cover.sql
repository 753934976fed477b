-- Days the active stock lasts at the last 28 days' average daily sales.
WITH u AS (SELECT product_id, SUM(quantity) AS active_units FROM stock_lots
           WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' GROUP BY product_id),
r AS (SELECT product_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM sale_events)
      WHERE sold_at >= TIMESTAMP '2024-11-03 00:00:00' AND sold_at < TIMESTAMP '2024-12-01 00:00:00' GROUP BY product_id)
SELECT u.product_id, CAST(u.active_units AS BIGINT) AS active_units, CAST(COALESCE(r.units, 0) AS BIGINT) AS units_28d,
       CASE WHEN COALESCE(r.units, 0) > 0 THEN CAST(u.active_units AS DOUBLE) / (CAST(r.units AS DOUBLE) / 28) END AS days_of_cover
FROM u LEFT JOIN r USING (product_id)
