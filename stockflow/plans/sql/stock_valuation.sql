-- Active units of each catalog product with an active lot, valued at its price.
SELECT p.product_id, CAST(u.active_units AS BIGINT) AS active_units, p.price,
       CAST(CAST(u.active_units AS DECIMAL(20,0)) * p.price AS DECIMAL(20,2)) AS stock_value
FROM products p
JOIN (SELECT product_id, SUM(quantity) AS active_units FROM stock_lots
      WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' GROUP BY product_id) u
  USING (product_id)
