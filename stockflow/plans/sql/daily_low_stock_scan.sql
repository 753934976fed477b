-- The scan's new alerts, numbered after the log's largest id in product and lot order.
SELECT (SELECT max(alert_id) FROM scan_alert_log) + row_number() OVER (ORDER BY p.product_id, l.stock_id) AS alert_id,
       p.product_id, l.stock_id,
       'Low stock for "' || p.name || '": ' || CAST(l.quantity AS VARCHAR) || ' left' AS message,
       TIMESTAMP '2024-12-01 00:00:00' AS alerted_at
FROM products p JOIN stock_lots l USING (product_id)
WHERE l.quantity < 10 AND lower(regexp_replace(l.status, '^\s+|\s+$', '', 'g')) = 'active'
  AND lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'active'
