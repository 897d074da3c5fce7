-- The five brands with most 2023 revenue in each segment.
WITH bl AS (SELECT *, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines), brands AS (
  SELECT year, brand,
    CASE WHEN reg IS NULL THEN 'Non-member'
         WHEN year(reg) = year AND month(reg) = month THEN 'New member'
         WHEN reg < make_date(year, month, 1) THEN 'Old member'
         ELSE 'Other' END AS dynamic_customer_type,
    sum(revenue) AS total_revenue, count(DISTINCT invoice_number) AS total_orders, sum(quantity) AS total_units
  FROM bl GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dynamic_customer_type
                               ORDER BY total_revenue DESC NULLS LAST, brand COLLATE C ASC NULLS LAST) AS rank
  FROM brands WHERE year = 2023
)
SELECT dynamic_customer_type, rank::INTEGER AS rank, brand, total_revenue::DECIMAL(28,2) AS total_revenue,
       total_orders::BIGINT AS total_orders, total_units::BIGINT AS total_units
FROM r WHERE rank <= 5
