-- Totals of one report week; no row when it has no sale.
SELECT DATE '2024-11-18' AS week_start, DATE '2024-11-24' AS week_end, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(*) AS sale_count
FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at >= TIMESTAMP '2024-11-18 00:00:00' AND sold_at < TIMESTAMP '2024-11-25 00:00:00'
HAVING COUNT(*) > 0
