-- Every Monday week's totals.
SELECT CAST(date_trunc('week', sold_at) AS DATE) AS week_start, CAST(date_trunc('week', sold_at) AS DATE) + 6 AS week_end,
       CAST(SUM(total) AS DECIMAL(20,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(*) AS sale_count
FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL GROUP BY 1
