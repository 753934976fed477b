-- Catalog rows passing the key and column rules, status canonical.
SELECT product_id, name, description, price, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, registered_at
FROM products
WHERE product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING COUNT(*) = 1)
  AND name IS NOT NULL AND length(name) <= 255 AND price IS NOT NULL
  AND (status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))
