-- Sale ids occurring in more than one row.
SELECT sale_id, COUNT(*) AS copies FROM sale_events GROUP BY sale_id HAVING COUNT(*) > 1
