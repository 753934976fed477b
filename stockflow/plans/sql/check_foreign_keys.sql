-- Child rows naming a product missing from the catalog.
SELECT DISTINCT * FROM (
  SELECT 'stock_lots' AS child_table, stock_id AS row_id, product_id FROM stock_lots
  UNION ALL SELECT 'sale_events', sale_id, product_id FROM sale_events
  UNION ALL SELECT 'stock_movements', movement_id, product_id FROM stock_movements
  UNION ALL SELECT 'scan_alert_log', alert_id, product_id FROM scan_alert_log)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
