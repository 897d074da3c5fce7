-- Share of each month's customers per segment with two or more invoices.
WITH l AS (
  SELECT *, coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines
), dim AS (
  SELECT customer_id, min(reg) AS reg FROM l WHERE customer_id IS NOT NULL GROUP BY 1
), seg AS (
  SELECT l.*, CASE WHEN d.reg IS NULL THEN 'Non-member'
         WHEN year(d.reg) = l.year AND month(d.reg) = l.month THEN 'New member'
         WHEN d.reg < make_date(l.year, l.month, 1) THEN 'Old member'
         ELSE 'Other' END AS dynamic_customer_type
  FROM l LEFT JOIN dim d ON l.customer_id = d.customer_id
),
c AS (SELECT year, month, dynamic_customer_type, customer_id, count(DISTINCT invoice_number) AS n
      FROM seg WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT year::INTEGER AS year, month::INTEGER AS month, dynamic_customer_type,
       count(customer_id)::BIGINT AS customers,
       count(customer_id) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
       100.0 * count(customer_id) FILTER (WHERE n >= 2) / nullif(count(customer_id), 0)::DOUBLE AS repeat_pct
FROM c GROUP BY 1, 2, 3
