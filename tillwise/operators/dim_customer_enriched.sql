-- Customer dimension with the member's current registry record.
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
dim AS (
  SELECT coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, min(CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END) AS registration_date, min(order_date) AS first_order_date,
         max(customer_number IS NOT NULL) AS is_member
  FROM sell_out_lines GROUP BY 1
)
SELECT d.customer_id, d.registration_date, d.first_order_date, d.is_member, r.birth_month, r.home_store, r.status,
       r.registration_date AS registry_registration_date,
       CASE WHEN d.registration_date IS NOT NULL AND r.registration_date IS NOT NULL
            THEN d.registration_date <> r.registration_date END AS date_mismatch
FROM dim d LEFT JOIN latest r ON d.customer_id = r.member_number
