-- The catalog after the last valid edit of each product overwrites its fields.
WITH v AS (SELECT * FROM product_edits WHERE name IS NOT NULL AND length(name) <= 255 AND price IS NOT NULL
           AND (status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('active', 'inactive'))),
last AS (SELECT product_id, arg_max({'n': name, 'd': description, 'p': price, 's': status}, (edited_at, edit_id)) AS e FROM v GROUP BY product_id)
SELECT p.product_id,
       CASE WHEN e IS NULL THEN p.name ELSE e.n END AS name,
       CASE WHEN e IS NULL THEN p.description ELSE e.d END AS description,
       CASE WHEN e IS NULL THEN p.price ELSE e.p END AS price,
       CASE WHEN e IS NULL THEN p.status ELSE lower(regexp_replace(e.s, '^\s+|\s+$', '', 'g')) END AS status,
       p.registered_at
FROM products p LEFT JOIN last USING (product_id)
