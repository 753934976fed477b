-- Catalog rows breaking a column rule, with every reason in rule order.
SELECT product_id, r AS reasons FROM (
  SELECT product_id, list_filter([
    CASE WHEN name IS NULL THEN 'name:null' END,
    CASE WHEN length(name) > 255 THEN 'name:length' END,
    CASE WHEN price IS NULL THEN 'price:null' END,
    CASE WHEN price IS NOT NULL AND TRY_CAST(price AS DECIMAL(10,2)) IS NULL THEN 'price:range' END,
    CASE WHEN status IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) NOT IN ('active', 'inactive') THEN 'status:domain' END
  ], lambda x: x IS NOT NULL) AS r FROM products) WHERE len(r) > 0
