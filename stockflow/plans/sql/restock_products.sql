-- Lots of active products that hold less than was sold in the four weeks before 2024-12-01, and fewer than ten units.
WITH lot AS (SELECT product_id, stock_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, stock_id DESC) AS rn
  FROM stock_lots WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active') WHERE rn = 1),
sold AS (SELECT product_id, sum(quantity)::BIGINT AS units_28d FROM (SELECT DISTINCT * FROM sale_events
         WHERE sold_at >= TIMESTAMP '2024-11-03' AND sold_at < TIMESTAMP '2024-12-01') GROUP BY product_id)
SELECT lot.product_id, stock_id, quantity, units_28d, units_28d - quantity AS purchased
FROM lot JOIN sold USING (product_id) JOIN products p USING (product_id)
WHERE lower(regexp_replace(p.status, '^\s+|\s+$', '', 'g')) = 'active' AND units_28d > 0 AND quantity < 10 AND quantity < units_28d
