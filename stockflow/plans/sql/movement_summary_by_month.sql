-- Monthly count and net change of movements per product and stored type.
SELECT product_id, CAST(date_trunc('month', moved_at) AS DATE) AS month, movement_type, COUNT(*) AS movements, CAST(SUM(quantity_change) AS BIGINT) AS net_change
FROM stock_movements WHERE moved_at IS NOT NULL GROUP BY 1, 2, 3
