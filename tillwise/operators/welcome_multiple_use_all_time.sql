-- Members with positive welcome-voucher lines on more than one invoice, all dates.
SELECT customer_number, count(DISTINCT invoice_number)::BIGINT AS uses, min(order_date) AS first_use,
       max(order_date) AS last_use, sum(revenue)::DECIMAL(28,2) AS revenue
FROM sell_out_lines
WHERE customer_number IS NOT NULL AND promotion_name = '10% new member' AND revenue > 0
GROUP BY 1 HAVING count(DISTINCT invoice_number) > 1
