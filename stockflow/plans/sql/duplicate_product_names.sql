-- Normal name forms shared by two or more products.
WITH n AS (SELECT product_id, regexp_replace(regexp_replace(lower(strip_accents(name)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS normal_name
           FROM products WHERE name IS NOT NULL)
SELECT normal_name, list_sort(list(product_id)) AS product_ids, COUNT(*) AS n FROM n GROUP BY normal_name HAVING COUNT(*) >= 2
