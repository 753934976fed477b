-- One detail row per complete sale of a named catalog product.
SELECT s.sale_id, p.name AS product_name, s.quantity AS units_sold, s.total AS revenue, CAST(s.sold_at AS DATE) AS sale_date,
       lower(regexp_replace(s.payment_method, '^\s+|\s+$', '', 'g')) AS payment_method, 1 AS sale_count
FROM (SELECT DISTINCT * FROM sale_events) s JOIN products p USING (product_id)
WHERE p.name IS NOT NULL AND s.total IS NOT NULL AND s.sold_at IS NOT NULL
  AND lower(regexp_replace(s.payment_method, '^\s+|\s+$', '', 'g')) IN ('cash', 'card', 'transfer')
