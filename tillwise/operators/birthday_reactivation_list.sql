-- December 2022 birthday-voucher buyers who did not use it again in December 2023.
WITH t AS (SELECT coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, order_date, revenue, promotion_name FROM sell_out_lines WHERE revenue > 0),
a AS (SELECT customer_id, max(CASE WHEN promotion_name = 'Birthday discount program' THEN 1 ELSE 0 END) AS b, sum(revenue) AS r
      FROM t WHERE order_date BETWEEN DATE '2022-12-01' AND DATE '2022-12-31' GROUP BY 1),
c AS (SELECT customer_id, max(CASE WHEN promotion_name = 'Birthday discount program' THEN 1 ELSE 0 END) AS b
      FROM t WHERE order_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31' GROUP BY 1)
SELECT a.customer_id, a.r::DECIMAL(28,2) AS base_revenue, c.customer_id IS NOT NULL AS returned
FROM a LEFT JOIN c ON a.customer_id = c.customer_id
WHERE a.customer_id IS NOT NULL AND a.b = 1 AND (c.b = 0 OR c.b IS NULL)
