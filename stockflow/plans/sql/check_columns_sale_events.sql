-- Sales breaking a column rule of the sales table, each sale once.
SELECT sale_id, r AS reasons FROM (
  SELECT sale_id, list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id:null' END,
    CASE WHEN quantity IS NULL THEN 'quantity:null' END,
    CASE WHEN total IS NULL THEN 'total:null' END,
    CASE WHEN payment_method IS NULL THEN 'payment_method:null' END,
    CASE WHEN payment_method IS NOT NULL AND lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) NOT IN ('cash', 'card', 'transfer') THEN 'payment_method:domain' END
  ], lambda x: x IS NOT NULL) AS r FROM (SELECT DISTINCT * FROM sale_events)) WHERE len(r) > 0
