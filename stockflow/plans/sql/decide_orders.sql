-- Order outcomes against running balances of the latest active lot.
WITH RECURSIVE o AS (SELECT DISTINCT order_id, product_id, quantity, ordered_at FROM order_requests),
lot AS (SELECT product_id, stock_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, stock_id DESC) AS rn
  FROM stock_lots WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active') WHERE rn = 1),
seq AS (SELECT o.*, o.product_id IN (SELECT product_id FROM products) AS found, l.quantity AS opening,
               row_number() OVER (PARTITION BY o.product_id ORDER BY o.ordered_at, o.order_id) AS n
        FROM o LEFT JOIN lot l USING (product_id)),
f AS (
  SELECT order_id, product_id, quantity, n, found, opening,
         CASE WHEN NOT found THEN 'product_not_found' WHEN opening IS NULL THEN 'insufficient_stock'
              WHEN opening >= quantity THEN 'accepted' ELSE 'insufficient_stock' END AS outcome,
         CASE WHEN NOT found OR opening IS NULL THEN NULL WHEN opening >= quantity THEN opening - quantity ELSE opening END AS b
  FROM seq WHERE n = 1
  UNION ALL
  SELECT q.order_id, q.product_id, q.quantity, q.n, q.found, q.opening,
         CASE WHEN NOT q.found THEN 'product_not_found' WHEN q.opening IS NULL THEN 'insufficient_stock'
              WHEN f.b >= q.quantity THEN 'accepted' ELSE 'insufficient_stock' END,
         CASE WHEN NOT q.found OR q.opening IS NULL THEN NULL WHEN f.b >= q.quantity THEN f.b - q.quantity ELSE f.b END
  FROM f JOIN seq q ON q.product_id = f.product_id AND q.n = f.n + 1)
SELECT order_id, product_id, outcome, CAST(b AS INTEGER) AS balance_after FROM f
