-- Segment moves of customers present in both 2022-12 and 2023-12.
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
a AS (SELECT customer_id, any_value(dynamic_customer_type) AS t, sum(revenue) AS r FROM seg WHERE year = 2022 AND month = 12 AND customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT customer_id, any_value(dynamic_customer_type) AS t, sum(revenue) AS r FROM seg WHERE year = 2023 AND month = 12 AND customer_id IS NOT NULL GROUP BY 1)
SELECT a.t AS base_type, b.t AS current_type, count(*)::BIGINT AS customers,
       sum(a.r)::DECIMAL(28,2) AS base_revenue, sum(b.r)::DECIMAL(28,2) AS current_revenue
FROM a JOIN b ON a.customer_id = b.customer_id GROUP BY 1, 2
