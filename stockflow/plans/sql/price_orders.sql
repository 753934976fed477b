-- Each order priced at the current catalog price.
SELECT o.order_id, o.product_id, o.quantity, p.product_id IS NOT NULL AS found, p.price AS unit_price,
       TRY_CAST(p.price * o.quantity AS DECIMAL(10,2)) AS amount
FROM (SELECT DISTINCT order_id, product_id, quantity FROM order_requests) o LEFT JOIN products p USING (product_id)
