-- Sales whose total differs from the current price times quantity.
SELECT s.sale_id, s.product_id, s.quantity, s.total, CAST(p.price * s.quantity AS DECIMAL(21,2)) AS expected_total,
       CAST(s.total - CAST(p.price * s.quantity AS DECIMAL(21,2)) AS DECIMAL(22,2)) AS difference
FROM (SELECT DISTINCT * FROM sale_events) s JOIN products p USING (product_id)
WHERE s.total IS NOT NULL AND s.total <> CAST(p.price * s.quantity AS DECIMAL(21,2))
