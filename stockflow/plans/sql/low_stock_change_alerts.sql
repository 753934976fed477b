-- One alert per lot change setting a quantity below 10.
SELECT u.update_id, l.stock_id, l.product_id,
       'Low stock for "' || p.name || '": ' || CAST(u.quantity AS VARCHAR) || ' left' AS message,
       u.changed_at AS alerted_at
FROM stock_updates u JOIN stock_lots l
  ON (u.stock_id IS NOT NULL AND l.stock_id = u.stock_id) OR (u.stock_id IS NULL AND l.product_id = u.product_id)
LEFT JOIN products p ON p.product_id = l.product_id
WHERE u.quantity < 10
