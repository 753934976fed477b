-- Status of products owning a set lot, from the closing active total; none counts as inactive.
WITH ch AS (
  SELECT u.update_id, u.changed_at, u.quantity, l.stock_id, l.product_id
  FROM stock_updates u JOIN stock_lots l
    ON (u.stock_id IS NOT NULL AND l.stock_id = u.stock_id) OR (u.stock_id IS NULL AND l.product_id = u.product_id)),
last AS (SELECT stock_id, arg_max(quantity, (changed_at, update_id)) AS q FROM ch GROUP BY stock_id),
closing AS (SELECT l.product_id, l.status, COALESCE(last.q, l.quantity) AS quantity FROM stock_lots l LEFT JOIN last USING (stock_id)),
tot AS (SELECT product_id, SUM(quantity) AS active_total FROM closing
        WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' GROUP BY product_id),
keys AS (SELECT DISTINCT product_id FROM ch WHERE product_id IN (SELECT product_id FROM products))
SELECT k.product_id, CAST(t.active_total AS BIGINT) AS active_total,
       CASE WHEN t.active_total IS NULL OR t.active_total <= 0 THEN 'inactive' ELSE 'active' END AS status
FROM keys k LEFT JOIN tot t USING (product_id)
