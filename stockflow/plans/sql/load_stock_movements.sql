-- Movements with a unique key, a known product and a valid type, type canonical.
SELECT movement_id, product_id, quantity_change, lower(regexp_replace(movement_type, '^\s+|\s+$', '', 'g')) AS movement_type, moved_at
FROM stock_movements
WHERE movement_id IN (SELECT movement_id FROM stock_movements GROUP BY movement_id HAVING COUNT(*) = 1)
  AND product_id IN (SELECT product_id FROM products)
  AND lower(regexp_replace(movement_type, '^\s+|\s+$', '', 'g')) IN ('sale', 'purchase', 'adjustment')
