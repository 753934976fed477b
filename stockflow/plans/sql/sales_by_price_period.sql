-- Per product and price it has had, the sales made while that price was valid.
WITH valid AS (
  SELECT e.product_id, e.edited_at, arg_max(e.price, e.edit_id) AS price FROM product_edits e JOIN products p USING (product_id)
  WHERE e.name IS NOT NULL AND length(e.name) <= 255 AND e.price IS NOT NULL
    AND (e.status IS NULL OR lower(regexp_replace(e.status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))
  GROUP BY ALL),
steps AS (SELECT product_id, price, NULL::TIMESTAMP AS valid_from FROM products UNION ALL SELECT product_id, price, edited_at FROM valid),
marked AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS before FROM steps),
periods AS (
  SELECT product_id, price, valid_from, row_number() OVER w AS period, lead(valid_from) OVER w AS valid_to
  FROM marked WHERE valid_from IS NULL OR price <> before WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)),
s AS (SELECT DISTINCT * FROM sale_events WHERE sold_at IS NOT NULL)
SELECT p.product_id, p.period::INTEGER AS period, p.price, p.valid_from, p.valid_to, count(s.sale_id) AS sales,
       coalesce(sum(s.quantity), 0)::BIGINT AS units, coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue
FROM periods p LEFT JOIN s ON s.product_id = p.product_id AND (p.valid_from IS NULL OR s.sold_at >= p.valid_from)
  AND (p.valid_to IS NULL OR s.sold_at < p.valid_to)
GROUP BY ALL
