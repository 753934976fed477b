-- Each product's most recently updated active lot, ties to the highest stock id.
SELECT product_id, stock_id, quantity, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, stock_id DESC) AS rn
  FROM stock_lots WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active') WHERE rn = 1
