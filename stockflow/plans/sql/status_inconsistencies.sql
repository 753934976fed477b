-- Active products without active stock and inactive ones holding some.
WITH t AS (SELECT product_id, SUM(quantity) AS active_total FROM stock_lots
           WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' GROUP BY product_id),
j AS (SELECT p.product_id, p.status, CAST(t.active_total AS BIGINT) AS active_total,
             lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) AS s FROM products p LEFT JOIN t USING (product_id))
SELECT product_id, status, active_total,
       CASE WHEN s = 'active' THEN 'active_without_stock' ELSE 'inactive_with_stock' END AS issue
FROM j WHERE (s = 'active' AND (active_total IS NULL OR active_total <= 0)) OR (s = 'inactive' AND active_total > 0)
