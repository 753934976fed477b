-- Weeks whose totals the weekly report table cannot hold.
WITH w AS (
  SELECT date_trunc('week', sold_at)::DATE AS week_start, sum(total)::DECIMAL(30, 2) AS revenue, sum(quantity)::BIGINT AS units_sold, count(*) AS sale_count
  FROM (SELECT DISTINCT * FROM sale_events WHERE sold_at IS NOT NULL) GROUP BY ALL),
r AS (SELECT *, list_filter([
  CASE WHEN revenue IS NULL THEN 'revenue:null' WHEN abs(revenue) >= 100000000 THEN 'revenue:range' END,
  CASE WHEN units_sold NOT BETWEEN -2147483648 AND 2147483647 THEN 'units_sold:range' END,
  CASE WHEN sale_count > 2147483647 THEN 'sale_count:range' END], lambda x: x IS NOT NULL) AS reasons FROM w)
SELECT * FROM r WHERE len(reasons) > 0
