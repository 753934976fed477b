-- Lots breaking a column rule, with every reason in rule order.
SELECT stock_id, r AS reasons FROM (
  SELECT stock_id, list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id:null' END,
    CASE WHEN quantity IS NULL THEN 'quantity:null' END,
    CASE WHEN status IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) NOT IN ('active', 'inactive') THEN 'status:domain' END
  ], lambda x: x IS NOT NULL) AS r FROM stock_lots) WHERE len(r) > 0
