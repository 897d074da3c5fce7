-- Birthday-voucher invoices that break the stated policy, with the first broken rule.
WITH v AS (SELECT DISTINCT * FROM member_registry),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_number ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
         home_store DESC NULLS LAST, created_date DESC NULLS LAST, birth_month DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY member_number) AS versions
  FROM v
), latest AS (
  SELECT member_number, created_date,
         CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS registration_date,
         birth_month, home_store, status, updated_at, versions::BIGINT AS versions
  FROM ranked WHERE rn = 1
),
inv AS (
  SELECT customer_number, invoice_number, order_date, sum(revenue)::DECIMAL(28,2) AS revenue
  FROM sell_out_lines
  WHERE promotion_name = 'Birthday discount program' AND revenue > 0 AND invoice_number IS NOT NULL
  GROUP BY 1, 2, 3
), x AS (
  SELECT i.*, r.birth_month, r.member_number IS NOT NULL AS registered,
         count(DISTINCT i.invoice_number) OVER (PARTITION BY i.customer_number, year(i.order_date)) AS uses
  FROM inv i LEFT JOIN latest r ON i.customer_number = r.member_number
)
SELECT customer_number, invoice_number, order_date, revenue, birth_month,
  CASE WHEN customer_number IS NULL THEN 'Guest'
       WHEN NOT registered THEN 'Not registered'
       WHEN birth_month IS NULL THEN 'Birth month unknown'
       WHEN month(order_date) <> birth_month THEN 'Outside birth month'
       WHEN uses > 1 THEN 'Repeat use in year' END AS reason
FROM x WHERE reason IS NOT NULL
