-- Lots with a unique key, a known product and a valid status, status canonical.
SELECT stock_id, product_id, quantity, updated_at, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
FROM stock_lots
WHERE stock_id IN (SELECT stock_id FROM stock_lots GROUP BY stock_id HAVING COUNT(*) = 1)
  AND product_id IN (SELECT product_id FROM products)
  AND (status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))
