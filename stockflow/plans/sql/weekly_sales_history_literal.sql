-- Sunday weeks up to Saturday 00:00:00; the rest of each Saturday counts nowhere.
WITH s AS (SELECT *, CAST(sold_at AS DATE) - CAST(dayofweek(sold_at) AS INTEGER) AS ws FROM (SELECT DISTINCT * FROM sale_events) WHERE sold_at IS NOT NULL)
SELECT ws AS week_start, ws + 6 AS week_end, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(*) AS sale_count
FROM s WHERE sold_at <= CAST(ws + 6 AS TIMESTAMP) GROUP BY ws
