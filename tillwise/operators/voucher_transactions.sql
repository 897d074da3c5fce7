-- Voucher ledger: every line with either exact voucher name, with its segment.
WITH l AS (
  SELECT *, coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines
), dim AS (
  SELECT customer_id, min(reg) AS reg FROM l WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT l.order_date, l.invoice_number, l.customer_id, l.promotion_name, l.revenue,
  CASE WHEN d.reg IS NULL THEN 'Non-member'
       WHEN year(d.reg) = l.year AND month(d.reg) = l.month THEN 'New member'
       WHEN d.reg < make_date(l.year, l.month, 1) THEN 'Old member'
       ELSE 'Other' END AS dynamic_customer_type
FROM l LEFT JOIN dim d ON l.customer_id = d.customer_id
WHERE l.promotion_name IN ('10% new member', 'Birthday discount program')
