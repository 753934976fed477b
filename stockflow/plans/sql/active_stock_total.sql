-- Per product of the lots: sum over active lots (NULL when none) and number of lots.
SELECT product_id,
       CAST(SUM(CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'active' THEN quantity END) AS BIGINT) AS active_total,
       COUNT(*) AS lots
FROM stock_lots GROUP BY product_id
