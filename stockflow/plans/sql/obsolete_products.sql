-- Inactive products whose latest sale is missing or before 2024-06-01.
SELECT p.product_id, max(s.sold_at) AS last_sale_at FROM products p LEFT JOIN sale_events s USING (product_id)
WHERE lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'inactive'
GROUP BY p.product_id HAVING max(s.sold_at) IS NULL OR max(s.sold_at) < TIMESTAMP '2024-06-01 00:00:00'
