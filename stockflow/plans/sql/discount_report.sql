-- Per product, what its sales brought in against their value at the price valid at the time.
WITH valid AS (
  SELECT product_id, edited_at, edit_id, price FROM product_edits
  WHERE name IS NOT NULL AND length(name) <= 255 AND price IS NOT NULL
    AND (status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))),
s AS (SELECT DISTINCT * FROM sale_events WHERE total IS NOT NULL AND sold_at IS NOT NULL),
priced AS (
  SELECT s.sale_id, s.product_id, s.total, s.quantity, coalesce(arg_max(v.price, (v.edited_at, v.edit_id)), any_value(p.price)) AS price
  FROM s JOIN products p USING (product_id) LEFT JOIN valid v ON v.product_id = s.product_id AND v.edited_at <= s.sold_at
  GROUP BY ALL)
SELECT product_id, count(*) AS sales, sum(price * quantity)::DECIMAL(30, 2) AS list_revenue, sum(total)::DECIMAL(30, 2) AS revenue,
       (sum(price * quantity) - sum(total))::DECIMAL(31, 2) AS discount
FROM priced GROUP BY product_id
