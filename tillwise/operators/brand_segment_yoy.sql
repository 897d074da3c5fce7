-- Revenue and orders per brand and line-level segment in 2022 and 2023.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines), b AS (
  SELECT year, brand,
    CASE WHEN reg IS NULL THEN 'Non-member' WHEN year(reg) = year AND month(reg) = month THEN 'New member'
         WHEN reg < make_date(year, month, 1) THEN 'Old member' ELSE 'Other' END AS dynamic_customer_type,
    sum(revenue) AS r, count(DISTINCT invoice_number) AS o
  FROM l GROUP BY 1, 2, 3
)
SELECT brand, dynamic_customer_type,
  max(r) FILTER (WHERE year = 2022)::DECIMAL(28,2) AS base_revenue, max(r) FILTER (WHERE year = 2023)::DECIMAL(28,2) AS current_revenue,
  coalesce(max(o) FILTER (WHERE year = 2022), 0)::BIGINT AS base_orders, coalesce(max(o) FILTER (WHERE year = 2023), 0)::BIGINT AS current_orders,
  100.0 * (max(r) FILTER (WHERE year = 2023)::DOUBLE - max(r) FILTER (WHERE year = 2022)::DOUBLE) / nullif(max(r) FILTER (WHERE year = 2022)::DOUBLE, 0) AS revenue_yoy
FROM b WHERE year IN (2022, 2023) GROUP BY 1, 2
