-- Inactive products and every lot of theirs, as removed rows.
SELECT 'product' AS kind, product_id AS row_id, product_id FROM products WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'inactive'
UNION ALL
SELECT 'lot', stock_id, product_id FROM stock_lots
WHERE product_id IN (SELECT product_id FROM products WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'inactive')
