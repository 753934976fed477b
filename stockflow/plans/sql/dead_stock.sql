-- Active lots with stock whose product sold nothing in the 90 days before 2024-12-01.
SELECT l.stock_id, l.product_id, l.quantity, (SELECT max(sold_at) FROM sale_events s WHERE s.product_id = l.product_id) AS last_sale_at
FROM stock_lots l
WHERE lower(regexp_replace(l.status, '^\s+|\s+$', '', 'g')) = 'active' AND l.quantity > 0
  AND l.product_id NOT IN (SELECT product_id FROM sale_events WHERE product_id IS NOT NULL
                           AND sold_at >= TIMESTAMP '2024-09-02 00:00:00' AND sold_at < TIMESTAMP '2024-12-01 00:00:00')
