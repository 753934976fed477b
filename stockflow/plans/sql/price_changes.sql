-- Versions whose price differs from the previous version's, with both prices.
WITH v AS (SELECT * FROM product_edits WHERE name IS NOT NULL AND length(name) <= 255 AND price IS NOT NULL
           AND (status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))
           AND product_id IN (SELECT product_id FROM products)),
allv AS (
  SELECT product_id, 0 AS version, price, registered_at AS valid_from FROM products
  UNION ALL
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY edited_at, edit_id) AS INTEGER), price, edited_at FROM v),
p AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY version) AS old_price FROM allv)
SELECT product_id, CAST(version AS INTEGER) AS version, valid_from AS changed_at, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN CAST((price - old_price) / old_price AS DOUBLE) END AS relative_change
FROM p WHERE version > 0 AND price IS DISTINCT FROM old_price
