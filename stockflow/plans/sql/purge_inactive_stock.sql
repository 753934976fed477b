-- Lots whose product is not an active catalog product.
SELECT stock_id, product_id, quantity FROM stock_lots
WHERE product_id NOT IN (SELECT product_id FROM products WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active')
