-- Weeks whose figures grew after their report ran.
WITH s AS (SELECT *, CAST(date_trunc('week', sold_at) AS DATE) AS week_start FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL),
a AS (SELECT week_start,
             CAST(COALESCE(SUM(CASE WHEN received_at < CAST(week_start + 7 AS TIMESTAMP) THEN total END), 0) AS DECIMAL(20,2)) AS reported_revenue,
             COUNT(CASE WHEN received_at < CAST(week_start + 7 AS TIMESTAMP) THEN 1 END) AS reported_sales,
             CAST(COALESCE(SUM(total), 0) AS DECIMAL(20,2)) AS final_revenue, COUNT(*) AS final_sales FROM s GROUP BY week_start)
SELECT * FROM a WHERE final_sales > reported_sales
