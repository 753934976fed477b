-- Sales rows of the looked-up products, copies included.
SELECT * FROM sale_events WHERE product_id IN (4101, 101, 999999999)
