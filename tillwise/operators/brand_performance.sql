-- Brand fact: revenue, invoices and units per booking year, brand and the
-- segment judged from the line's own registration date.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines)
SELECT year::INTEGER AS year, brand,
  CASE WHEN reg IS NULL THEN 'Non-member'
       WHEN year(reg) = year AND month(reg) = month THEN 'New member'
       WHEN reg < make_date(year, month, 1) THEN 'Old member'
       ELSE 'Other' END AS dynamic_customer_type,
  sum(revenue)::DECIMAL(28,2) AS total_revenue,
  count(DISTINCT invoice_number)::BIGINT AS total_orders,
  sum(quantity)::BIGINT AS total_units
FROM l GROUP BY 1, 2, 3
