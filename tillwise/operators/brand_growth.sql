-- Revenue per brand in 2022 and 2023 with change and yoy.
WITH bl AS (SELECT *, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines), brands AS (
  SELECT year, brand,
    CASE WHEN reg IS NULL THEN 'Non-member'
         WHEN year(reg) = year AND month(reg) = month THEN 'New member'
         WHEN reg < make_date(year, month, 1) THEN 'Old member'
         ELSE 'Other' END AS dynamic_customer_type,
    sum(revenue) AS total_revenue, count(DISTINCT invoice_number) AS total_orders, sum(quantity) AS total_units
  FROM bl GROUP BY 1, 2, 3
), g AS (
  SELECT brand, sum(total_revenue) FILTER (WHERE year = 2022) AS b, sum(total_revenue) FILTER (WHERE year = 2023) AS c
  FROM brands WHERE year IN (2022, 2023) GROUP BY brand
)
SELECT brand, b::DECIMAL(38,2) AS base_revenue, c::DECIMAL(38,2) AS current_revenue, (c - b)::DECIMAL(38,2) AS change,
       100.0 * (c::DOUBLE - b::DOUBLE) / nullif(b::DOUBLE, 0) AS revenue_yoy
FROM g
