-- Revenue, orders and AOV of 2022-12 and 2023-12 with year-over-year change.
WITH k AS (
  SELECT sum(revenue) FILTER (WHERE year = 2022 AND month = 12) AS br,
         sum(revenue) FILTER (WHERE year = 2023 AND month = 12) AS cr,
         count(DISTINCT invoice_number) FILTER (WHERE year = 2022 AND month = 12) AS bo,
         count(DISTINCT invoice_number) FILTER (WHERE year = 2023 AND month = 12) AS co
  FROM sell_out_lines
), kp AS (
  SELECT br, cr, bo, co, br::DOUBLE / nullif(bo, 0) AS ba, cr::DOUBLE / nullif(co, 0) AS ca FROM k
)
SELECT br::DECIMAL(28,2) AS base_revenue, cr::DECIMAL(28,2) AS current_revenue,
       100.0 * (cr::DOUBLE - br::DOUBLE) / nullif(br::DOUBLE, 0) AS revenue_yoy,
       bo::BIGINT AS base_orders, co::BIGINT AS current_orders,
       100.0 * (co - bo) / nullif(bo, 0)::DOUBLE AS orders_yoy,
       ba AS base_aov, ca AS current_aov, 100.0 * (ca - ba) / nullif(ba, 0) AS aov_yoy
FROM kp
