-- Accepted requests with their new product and lot ids.
WITH ok AS (SELECT * FROM new_products WHERE name IS NOT NULL AND length(name) <= 255
            AND (status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))),
k AS (SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS k FROM ok)
SELECT request_id, (SELECT max(product_id) FROM products) + k AS product_id, (SELECT max(stock_id) FROM stock_lots) + k AS stock_id,
       name, description, price, quantity, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, requested_at AS registered_at
FROM k
