-- Each obsolete candidate, deleted with its lots or blocked by a reference.
WITH c AS (SELECT p.product_id FROM products p LEFT JOIN sale_events s USING (product_id)
           WHERE lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'inactive'
           GROUP BY p.product_id HAVING max(s.sold_at) IS NULL OR max(s.sold_at) < TIMESTAMP '2024-06-01 00:00:00'),
refs AS (SELECT product_id FROM sale_events UNION SELECT product_id FROM stock_movements UNION SELECT product_id FROM scan_alert_log)
SELECT c.product_id, CASE WHEN c.product_id IN (SELECT product_id FROM refs WHERE product_id IS NOT NULL) THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN c.product_id IN (SELECT product_id FROM refs WHERE product_id IS NOT NULL) THEN 0
            ELSE (SELECT COUNT(*) FROM stock_lots l WHERE l.product_id = c.product_id) END AS lots_deleted
FROM c
