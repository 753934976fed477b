-- Each logged movement with the balance it leaves, from the opening count on.
WITH o AS (SELECT l.product_id, sum(o.quantity) AS opening FROM stock_lots l JOIN opening_stock o USING (stock_id) GROUP BY ALL)
SELECT movement_id, m.product_id, moved_at, movement_type, quantity_change, (coalesce(opening, 0) + sum(quantity_change)
       OVER (PARTITION BY m.product_id ORDER BY moved_at NULLS FIRST, movement_id ROWS UNBOUNDED PRECEDING))::BIGINT AS balance_after
FROM stock_movements m LEFT JOIN o USING (product_id)
