-- Revenue and orders per store in 2022-12 and 2023-12 with attributes and yoy.
WITH l AS (
  SELECT s.store_code AS code, x.* FROM sell_out_lines x LEFT JOIN store_directory s ON x.store_code = s.store_code
  WHERE (x.year = 2022 AND x.month = 12) OR (x.year = 2023 AND x.month = 12)
), g AS (
  SELECT code, sum(revenue) FILTER (WHERE year = 2022) AS b, sum(revenue) FILTER (WHERE year = 2023) AS c,
         count(DISTINCT invoice_number) FILTER (WHERE year = 2022) AS bo, count(DISTINCT invoice_number) FILTER (WHERE year = 2023) AS co
  FROM l GROUP BY 1
)
SELECT g.code AS store_code, s.store_name, s.region, s.city, g.b::DECIMAL(28,2) AS base_revenue, g.c::DECIMAL(28,2) AS current_revenue,
       g.bo::BIGINT AS base_orders, g.co::BIGINT AS current_orders,
       100.0 * (g.c::DOUBLE - g.b::DOUBLE) / nullif(g.b::DOUBLE, 0) AS revenue_yoy
FROM g LEFT JOIN store_directory s ON g.code = s.store_code
