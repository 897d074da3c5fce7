-- Each headline KPI indexed as current over base times 100.
WITH k AS (
  SELECT sum(revenue) FILTER (WHERE year = 2022 AND month = 12) AS br,
         sum(revenue) FILTER (WHERE year = 2023 AND month = 12) AS cr,
         count(DISTINCT invoice_number) FILTER (WHERE year = 2022 AND month = 12) AS bo,
         count(DISTINCT invoice_number) FILTER (WHERE year = 2023 AND month = 12) AS co
  FROM sell_out_lines
), kp AS (
  SELECT br, cr, bo, co, br::DOUBLE / nullif(bo, 0) AS ba, cr::DOUBLE / nullif(co, 0) AS ca FROM k
), v AS (
  SELECT 'revenue' AS measure, br::DOUBLE AS base_value, cr::DOUBLE AS current_value FROM kp
  UNION ALL SELECT 'orders', bo::DOUBLE, co::DOUBLE FROM kp
  UNION ALL SELECT 'aov', ba, ca FROM kp
)
SELECT measure, base_value, current_value, 100.0 * current_value / nullif(base_value, 0) AS index FROM v
