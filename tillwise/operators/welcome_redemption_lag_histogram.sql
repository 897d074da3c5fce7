-- Welcome-voucher invoices, customers and revenue by days since registration.
WITH l AS (SELECT *, coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines),
dim AS (SELECT customer_id, min(reg) AS registration_date FROM l GROUP BY 1),
x AS (SELECT l.customer_id, l.invoice_number, l.revenue, (l.order_date - d.registration_date)::INTEGER AS days
      FROM l JOIN dim d ON l.customer_id = d.customer_id
      WHERE l.promotion_name = '10% new member' AND l.revenue > 0 AND d.registration_date IS NOT NULL)
SELECT days, count(DISTINCT CASE WHEN invoice_number IS NOT NULL THEN customer_id || chr(1) || invoice_number END)::BIGINT AS invoices,
       count(DISTINCT customer_id)::BIGINT AS customers, sum(revenue)::DECIMAL(28,2) AS revenue
FROM x GROUP BY 1
