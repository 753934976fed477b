-- Lots left after deleting unreferenced obsolete products and then every lot of a non-active product.
WITH c AS (SELECT p.product_id FROM products p LEFT JOIN sale_events s USING (product_id)
           WHERE lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'inactive'
           GROUP BY p.product_id HAVING max(s.sold_at) IS NULL OR max(s.sold_at) < TIMESTAMP '2024-06-01 00:00:00'),
refs AS (SELECT product_id FROM sale_events UNION SELECT product_id FROM stock_movements UNION SELECT product_id FROM scan_alert_log),
deleted AS (SELECT product_id FROM c WHERE product_id NOT IN (SELECT product_id FROM refs WHERE product_id IS NOT NULL)),
kept AS (SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM deleted))
SELECT stock_id, product_id, quantity FROM stock_lots
WHERE product_id IN (SELECT product_id FROM kept WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active')
