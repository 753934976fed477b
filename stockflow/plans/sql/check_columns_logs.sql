-- Movements and scan alerts that break a column rule of their log.
WITH r AS (
  SELECT 'stock_movements' AS log, movement_id AS row_id, list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id:null' END, CASE WHEN quantity_change IS NULL THEN 'quantity_change:null' END,
    CASE WHEN movement_type IS NULL THEN 'movement_type:null'
         WHEN lower(regexp_replace(movement_type, '^\s+|\s+$', '', 'g')) NOT IN ('sale', 'purchase', 'adjustment') THEN 'movement_type:domain' END
  ], lambda x: x IS NOT NULL) AS reasons FROM stock_movements
  UNION ALL
  SELECT 'scan_alert_log', alert_id, CASE WHEN length(message) > 255 THEN ['message:length'] ELSE [] END FROM scan_alert_log)
SELECT * FROM r WHERE len(reasons) > 0
