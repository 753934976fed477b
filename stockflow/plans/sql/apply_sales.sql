-- The stock fold: each product's sales in arrival order against its latest active lot.
WITH RECURSIVE s AS (SELECT DISTINCT * FROM sale_events WHERE product_id IS NOT NULL),
lot AS (SELECT product_id, stock_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, stock_id DESC) AS rn
  FROM stock_lots WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active') WHERE rn = 1),
seq AS (SELECT s.*, l.stock_id, l.quantity AS opening,
               row_number() OVER (PARTITION BY s.product_id ORDER BY s.received_at, s.sale_id) AS n
        FROM s LEFT JOIN lot l USING (product_id) ),
f AS (
  SELECT sale_id, product_id, stock_id, quantity, total, n, opening,
         CASE WHEN opening IS NULL THEN 0 >= quantity ELSE opening >= quantity END AS fulfilled,
         CASE WHEN opening IS NULL THEN 0
              WHEN opening >= quantity THEN opening - quantity ELSE opening END AS b
  FROM seq WHERE n = 1
  UNION ALL
  SELECT q.sale_id, q.product_id, q.stock_id, q.quantity, q.total, q.n, q.opening,
         CASE WHEN q.opening IS NULL THEN 0 >= q.quantity ELSE f.b >= q.quantity END,
         CASE WHEN q.opening IS NULL THEN 0
              WHEN f.b >= q.quantity THEN f.b - q.quantity ELSE f.b END
  FROM f JOIN seq q ON q.product_id = f.product_id AND q.n = f.n + 1)
SELECT sale_id, product_id, stock_id, quantity, fulfilled, CAST(b AS INTEGER) AS balance_after FROM f
