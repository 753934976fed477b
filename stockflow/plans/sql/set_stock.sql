-- One row per update and the lot it names.
SELECT u.update_id, l.stock_id, l.product_id, u.quantity, l.status, u.changed_at
FROM stock_updates u JOIN stock_lots l
  ON (u.stock_id IS NOT NULL AND l.stock_id = u.stock_id) OR (u.stock_id IS NULL AND l.product_id = u.product_id)
