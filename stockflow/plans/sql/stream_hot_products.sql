-- Top ten products by units in each trailing seven-day window ending on each sale day.
WITH s AS (SELECT product_id, CAST(sold_at AS DATE) AS day, quantity FROM (SELECT DISTINCT * FROM sale_events)
           WHERE sold_at IS NOT NULL AND product_id IS NOT NULL),
days AS (SELECT CAST(range AS DATE) AS d FROM range((SELECT min(day) FROM s), (SELECT max(day) FROM s) + 1, INTERVAL 1 DAY)),
w AS (SELECT d AS window_end_day, product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold FROM days JOIN s ON s.day BETWEEN d - 6 AND d GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_end_day ORDER BY units_sold DESC, product_id) AS INTEGER) AS rank FROM w)
SELECT window_end_day, rank, product_id, units_sold FROM r WHERE rank <= 10
