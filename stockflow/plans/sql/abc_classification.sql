-- Revenue classes by the share of revenue ranked before each product.
WITH r AS (SELECT product_id, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue FROM (SELECT DISTINCT * FROM sale_events)
           WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id HAVING SUM(total) > 0),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
             COALESCE(SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM r)
SELECT product_id, revenue, rank, CAST(before AS DOUBLE) / CAST((SELECT SUM(revenue) FROM r) AS DOUBLE) AS prior_share,
       CASE WHEN CAST(before AS DOUBLE) / CAST((SELECT SUM(revenue) FROM r) AS DOUBLE) < 0.80 THEN 'A'
            WHEN CAST(before AS DOUBLE) / CAST((SELECT SUM(revenue) FROM r) AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM k
