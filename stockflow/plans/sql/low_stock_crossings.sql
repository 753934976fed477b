-- Changes that take a lot from 10 or more to below 10.
WITH ch AS (
  SELECT u.update_id, u.changed_at, u.quantity, l.stock_id, l.product_id, l.quantity AS stored
  FROM stock_updates u JOIN stock_lots l
    ON (u.stock_id IS NOT NULL AND l.stock_id = u.stock_id) OR (u.stock_id IS NULL AND l.product_id = u.product_id)),
seq AS (SELECT *, COALESCE(lag(quantity) OVER (PARTITION BY stock_id ORDER BY changed_at, update_id), stored) AS previous_quantity FROM ch)
SELECT update_id, stock_id, product_id, previous_quantity, quantity FROM seq WHERE previous_quantity >= 10 AND quantity < 10
