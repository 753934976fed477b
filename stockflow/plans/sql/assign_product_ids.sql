-- Every request numbered after the largest product id, in request order.
SELECT request_id, (SELECT max(product_id) FROM products) + row_number() OVER (ORDER BY requested_at, request_id) AS product_id
FROM new_products
