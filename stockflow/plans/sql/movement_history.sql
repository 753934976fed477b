-- The hot product's movements, newest first.
SELECT CAST(row_number() OVER (ORDER BY moved_at DESC NULLS LAST, movement_id DESC) AS INTEGER) AS position, *
FROM stock_movements WHERE product_id = 4101
