-- Units in the 28 days before 2024-12-01 against the 28 days before those.
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM sale_events)
           WHERE sold_at >= TIMESTAMP '2024-10-06 00:00:00' AND sold_at < TIMESTAMP '2024-12-01 00:00:00' AND product_id IS NOT NULL),
a AS (SELECT product_id,
             CAST(SUM(CASE WHEN sold_at >= TIMESTAMP '2024-11-03 00:00:00' THEN quantity ELSE 0 END) AS BIGINT) AS recent_units,
             CAST(SUM(CASE WHEN sold_at < TIMESTAMP '2024-11-03 00:00:00' THEN quantity ELSE 0 END) AS BIGINT) AS prior_units
      FROM s GROUP BY product_id)
SELECT *, CASE WHEN prior_units > 0 THEN CAST(recent_units AS DOUBLE) / prior_units END AS trend FROM a
