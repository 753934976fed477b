-- Daily units, revenue and sales per product.
SELECT product_id, CAST(sold_at AS DATE) AS day, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS sales
FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
