-- Revenue per region in 2022-12 and 2023-12 with yoy.
WITH g AS (
  SELECT region,
         sum(revenue) FILTER (WHERE year = 2022 AND month = 12) AS b,
         sum(revenue) FILTER (WHERE year = 2023 AND month = 12) AS c
  FROM sell_out_lines WHERE (year = 2022 AND month = 12) OR (year = 2023 AND month = 12)
  GROUP BY region
)
SELECT region, b::DECIMAL(28,2) AS base_revenue, c::DECIMAL(28,2) AS current_revenue,
       100.0 * (c::DOUBLE - b::DOUBLE) / nullif(b::DOUBLE, 0) AS revenue_yoy
FROM g
