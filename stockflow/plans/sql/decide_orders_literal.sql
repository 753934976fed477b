-- Literal order outcomes: the only lot of any status, deducted again when the sale is recorded.
WITH RECURSIVE o AS (SELECT DISTINCT order_id, product_id, quantity, ordered_at FROM order_requests),
info AS (SELECT product_id, COUNT(*) AS lots, max(quantity) AS q1,
                bool_or(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active') AS act FROM stock_lots GROUP BY product_id),
seq AS (SELECT o.*, o.product_id IN (SELECT product_id FROM products) AS found, COALESCE(i.lots, 0) AS lots,
               CASE WHEN i.lots = 1 THEN i.q1 END AS opening, COALESCE(i.act, false) AND i.lots = 1 AS act,
               row_number() OVER (PARTITION BY o.product_id ORDER BY o.ordered_at, o.order_id) AS n
        FROM o LEFT JOIN info i USING (product_id)),
f AS (
  SELECT order_id, product_id, quantity, n, found, lots, act, opening,
         CASE WHEN NOT found THEN 'product_not_found' WHEN lots >= 2 THEN 'ambiguous_stock' WHEN lots = 0 THEN 'accepted'
              WHEN opening < quantity THEN 'insufficient_stock' ELSE 'accepted' END AS outcome,
         CASE WHEN NOT found OR lots <> 1 THEN NULL WHEN opening < quantity THEN opening
              WHEN act AND opening - quantity >= quantity THEN opening - 2 * quantity ELSE opening - quantity END AS b
  FROM seq WHERE n = 1
  UNION ALL
  SELECT q.order_id, q.product_id, q.quantity, q.n, q.found, q.lots, q.act, q.opening,
         CASE WHEN NOT q.found THEN 'product_not_found' WHEN q.lots >= 2 THEN 'ambiguous_stock' WHEN q.lots = 0 THEN 'accepted'
              WHEN f.b < q.quantity THEN 'insufficient_stock' ELSE 'accepted' END,
         CASE WHEN NOT q.found OR q.lots <> 1 THEN NULL WHEN f.b < q.quantity THEN f.b
              WHEN q.act AND f.b - q.quantity >= q.quantity THEN f.b - 2 * q.quantity ELSE f.b - q.quantity END
  FROM f JOIN seq q ON q.product_id = f.product_id AND q.n = f.n + 1)
SELECT order_id, product_id, outcome, CAST(b AS INTEGER) AS balance_after FROM f
