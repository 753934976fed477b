-- Inactive products without a sale since 2024-06-01, with the number of rows that go with them.
WITH gone AS (SELECT product_id FROM products WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'inactive'
  AND product_id NOT IN (SELECT product_id FROM sale_events WHERE sold_at >= TIMESTAMP '2024-06-01' AND product_id IS NOT NULL))
SELECT product_id, (SELECT count(*) FROM stock_lots l WHERE l.product_id = g.product_id) AS lots,
       (SELECT count(DISTINCT sale_id) FROM sale_events s WHERE s.product_id = g.product_id) AS sales,
       (SELECT count(*) FROM stock_movements m WHERE m.product_id = g.product_id) AS movements,
       (SELECT count(*) FROM scan_alert_log a WHERE a.product_id = g.product_id) AS alerts
FROM gone g
