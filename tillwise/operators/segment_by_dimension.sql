-- Every line with customer key, the key's earliest registration date and segment.
WITH l AS (
  SELECT *, coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines
), dim AS (
  SELECT customer_id AS cid, min(reg) AS registration_date FROM l WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT l.* EXCLUDE (reg), d.registration_date,
  CASE WHEN d.registration_date IS NULL THEN 'Non-member'
       WHEN year(d.registration_date) = l.year AND month(d.registration_date) = l.month THEN 'New member'
       WHEN d.registration_date < make_date(l.year, l.month, 1) THEN 'Old member'
       ELSE 'Other' END AS dynamic_customer_type
FROM l LEFT JOIN dim d ON l.customer_id = d.cid
