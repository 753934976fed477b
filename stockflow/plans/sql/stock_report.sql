-- Active lots of active products, numbered by folded name, product and lot.
SELECT CAST(row_number() OVER (ORDER BY lower(strip_accents(p.name)) NULLS FIRST, p.product_id, l.stock_id) AS INTEGER) AS position,
       p.product_id, l.stock_id, p.name, l.quantity AS current_stock
FROM products p JOIN stock_lots l USING (product_id)
WHERE lower(regexp_replace(l.status, '^\s+|\s+$', '', 'g')) = 'active' AND lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'active'
