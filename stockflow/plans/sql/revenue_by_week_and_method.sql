-- Weekly revenue and count per method, with weekly and grand totals.
WITH s AS (SELECT CAST(date_trunc('week', sold_at) AS DATE) AS week_start,
                  CASE WHEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) IN ('cash', 'card', 'transfer')
                       THEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) ELSE 'other' END AS method, total
           FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL)
SELECT week_start, method, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS sale_count FROM s GROUP BY ROLLUP (week_start, method)
