-- Sales received more than a day late, and whether after their week closed.
WITH s AS (SELECT sale_id, sold_at, received_at, date_diff('second', sold_at, received_at) AS delay_seconds,
                  CAST(date_trunc('week', sold_at) AS DATE) AS week_start FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL)
SELECT sale_id, sold_at, received_at, CAST(delay_seconds AS BIGINT) AS delay_seconds, week_start,
       received_at >= CAST(week_start + 7 AS TIMESTAMP) AS after_week FROM s WHERE delay_seconds > 86400
