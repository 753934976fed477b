-- The five best-selling products by revenue in each week.
WITH w AS (SELECT CAST(date_trunc('week', sold_at) AS DATE) AS week_start, product_id, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
           FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL AND product_id IS NOT NULL AND total IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM w)
SELECT week_start, rank, product_id, revenue, units FROM r WHERE rank <= 5
