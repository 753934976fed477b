-- Stored quantity of each lot against its opening count plus logged movements.
WITH lot AS (SELECT product_id, stock_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, stock_id DESC) AS rn
  FROM stock_lots WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active') WHERE rn = 1),
moved AS (SELECT lot.stock_id, sum(quantity_change)::BIGINT AS change FROM stock_movements JOIN lot USING (product_id) GROUP BY ALL)
SELECT l.stock_id, l.product_id, l.quantity, o.quantity AS opening_quantity, coalesce(m.change, 0) AS logged_change,
       l.quantity - (o.quantity + coalesce(m.change, 0)) AS gap
FROM stock_lots l LEFT JOIN opening_stock o USING (stock_id) LEFT JOIN moved m USING (stock_id)
