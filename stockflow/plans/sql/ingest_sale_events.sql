-- Accepted sales, once per sale id, payment method canonical.
SELECT sale_id, product_id, quantity, total, sold_at, lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS payment_method
FROM (SELECT DISTINCT * FROM sale_events)
WHERE product_id IN (SELECT product_id FROM products) AND total IS NOT NULL
  AND lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) IN ('cash', 'card', 'transfer')
