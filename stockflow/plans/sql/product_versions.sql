-- Version 0 from the catalog, then each valid edit of a known product.
WITH v AS (SELECT * FROM product_edits WHERE name IS NOT NULL AND length(name) <= 255 AND price IS NOT NULL
           AND (status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))
           AND product_id IN (SELECT product_id FROM products)),
allv AS (
  SELECT product_id, 0 AS version, name, description, price, status, registered_at AS valid_from FROM products
  UNION ALL
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY edited_at, edit_id) AS INTEGER), name, description, price, status, edited_at FROM v)
SELECT product_id, CAST(version AS INTEGER) AS version, name, description, price, status, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to FROM allv
