-- Inactive products referenced by sales, movements or scan alerts, and by which.
WITH refs AS (SELECT DISTINCT product_id, 'sale_events' AS t FROM sale_events
              UNION SELECT DISTINCT product_id, 'stock_movements' FROM stock_movements
              UNION SELECT DISTINCT product_id, 'scan_alert_log' FROM scan_alert_log)
SELECT p.product_id, list_sort(list(DISTINCT r.t)) AS blocked_by
FROM products p JOIN refs r USING (product_id)
WHERE lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'inactive' GROUP BY p.product_id
