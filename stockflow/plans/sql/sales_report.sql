-- All-time units and revenue per catalog product with positive units, numbered by folded name.
WITH t AS (SELECT product_id, SUM(quantity) AS units_sold, SUM(total) AS revenue FROM (SELECT DISTINCT * FROM sale_events) GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY lower(strip_accents(p.name)) NULLS FIRST, p.product_id) AS INTEGER) AS position,
       p.product_id, p.name, CAST(t.units_sold AS BIGINT) AS units_sold, CAST(t.revenue AS DECIMAL(20,2)) AS revenue
FROM products p JOIN t USING (product_id) WHERE t.units_sold > 0
