-- Inactive products the purge's join matches: no sale, or any sale missing a time or before 2024-06-01.
SELECT p.product_id, min(s.sold_at) AS first_sale_at FROM products p LEFT JOIN sale_events s USING (product_id)
WHERE lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'inactive'
GROUP BY p.product_id
HAVING COUNT(s.product_id) = 0 OR bool_or(s.product_id IS NOT NULL AND (s.sold_at IS NULL OR s.sold_at < TIMESTAMP '2024-06-01 00:00:00'))
