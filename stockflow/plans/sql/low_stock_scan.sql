-- Active lots below 10 of active products, with the alert text.
SELECT p.product_id, l.stock_id, p.name, l.quantity,
       'Low stock for "' || p.name || '": ' || CAST(l.quantity AS VARCHAR) || ' left' AS message
FROM products p JOIN stock_lots l USING (product_id)
WHERE l.quantity < 10 AND lower(regexp_replace(l.status, '^\s+|\s+$', '', 'g')) = 'active'
  AND lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'active'
