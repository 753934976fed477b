-- Products that stay after merging those of the same name, with what names them then.
WITH n AS (SELECT product_id, regexp_replace(regexp_replace(lower(strip_accents(name)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS form FROM products),
m AS (SELECT product_id, CASE WHEN form IS NULL THEN product_id ELSE min(product_id) OVER (PARTITION BY form) END AS kept FROM n),
sold AS (SELECT m.kept, sum(s.quantity) AS units FROM (SELECT DISTINCT * FROM sale_events) s JOIN m USING (product_id) GROUP BY ALL),
lot AS (SELECT m.kept, count(*) AS lots, sum(quantity) AS units FROM stock_lots JOIN m USING (product_id) GROUP BY ALL),
mov AS (SELECT m.kept, count(*) AS n FROM stock_movements JOIN m USING (product_id) GROUP BY ALL),
ale AS (SELECT m.kept, count(*) AS n FROM scan_alert_log JOIN m USING (product_id) GROUP BY ALL),
dup AS (SELECT kept, count(*) - 1 AS merged FROM m GROUP BY kept)
SELECT p.product_id, p.name, dup.merged, coalesce(lot.lots, 0) AS lots, coalesce(lot.units, 0)::BIGINT AS stock_units,
       coalesce(sold.units, 0)::BIGINT AS units_sold, coalesce(mov.n, 0) AS movements, coalesce(ale.n, 0) AS alerts
FROM products p JOIN dup ON dup.kept = p.product_id LEFT JOIN sold ON sold.kept = p.product_id LEFT JOIN lot ON lot.kept = p.product_id
LEFT JOIN mov ON mov.kept = p.product_id LEFT JOIN ale ON ale.kept = p.product_id
