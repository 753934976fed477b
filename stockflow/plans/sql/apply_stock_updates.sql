-- Every lot with its closing quantity and the number of updates that set it.
WITH ch AS (
  SELECT u.update_id, u.changed_at, u.quantity, l.stock_id
  FROM stock_updates u JOIN stock_lots l
    ON (u.stock_id IS NOT NULL AND l.stock_id = u.stock_id) OR (u.stock_id IS NULL AND l.product_id = u.product_id)),
last AS (SELECT stock_id, arg_max(quantity, (changed_at, update_id)) AS q, COUNT(*) AS n FROM ch GROUP BY stock_id)
SELECT l.stock_id, l.product_id, CAST(COALESCE(last.q, l.quantity) AS INTEGER) AS quantity, COALESCE(last.n, 0) AS updates
FROM stock_lots l LEFT JOIN last USING (stock_id)
