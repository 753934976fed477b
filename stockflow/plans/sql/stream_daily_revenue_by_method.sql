-- Daily revenue and sale count per payment method over the stream.
SELECT CAST(sold_at AS DATE) AS day,
       CASE WHEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) IN ('cash', 'card', 'transfer')
            THEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) ELSE 'other' END AS payment_method,
       CAST(SUM(total) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS sale_count
FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL GROUP BY 1, 2
