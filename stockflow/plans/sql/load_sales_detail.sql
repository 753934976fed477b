-- Every sale with the reasons why the sales detail table cannot hold it.
WITH r AS (SELECT s.sale_id, list_filter([
  CASE WHEN p.name IS NULL THEN 'product:null' WHEN length(p.name) > 255 THEN 'product:length' END,
  CASE WHEN s.total IS NULL THEN 'total:null' END, CASE WHEN s.sold_at IS NULL THEN 'sold_at:null' END,
  CASE WHEN s.payment_method IS NULL THEN 'payment_method:null'
       WHEN lower(regexp_replace(s.payment_method, '^\s+|\s+$', '', 'g')) NOT IN ('cash', 'card', 'transfer') THEN 'payment_method:domain' END
  ], lambda x: x IS NOT NULL) AS reasons FROM (SELECT DISTINCT * FROM sale_events) s LEFT JOIN products p USING (product_id))
SELECT sale_id, len(reasons) = 0 AS loaded, reasons FROM r
