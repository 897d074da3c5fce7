-- Users, orders, revenue and AOV per voucher over December 2023 positive lines.
WITH l AS (
  SELECT *, coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines
), dim AS (
  SELECT customer_id, min(reg) AS registration_date, min(order_date) AS first_order_date,
         max(customer_number IS NOT NULL) AS is_member
  FROM l GROUP BY 1
), txns AS (
  SELECT l.order_date, l.invoice_number, l.customer_id, l.promotion_name, l.revenue,
    CASE WHEN d.registration_date IS NULL THEN 'Non-member'
         WHEN year(d.registration_date) = l.year AND month(d.registration_date) = l.month THEN 'New member'
         WHEN d.registration_date < make_date(l.year, l.month, 1) THEN 'Old member'
         ELSE 'Other' END AS dynamic_customer_type
  FROM l LEFT JOIN dim d ON l.customer_id = d.customer_id
  WHERE l.promotion_name IN ('10% new member', 'Birthday discount program')
)
SELECT promotion_name, count(DISTINCT customer_id)::BIGINT AS users,
       count(DISTINCT invoice_number)::BIGINT AS orders, sum(revenue)::DECIMAL(28,2) AS revenue,
       sum(revenue)::DOUBLE / nullif(count(DISTINCT invoice_number), 0) AS aov
FROM txns WHERE revenue > 0 AND year(order_date) = 2023 AND month(order_date) = 12
GROUP BY 1
