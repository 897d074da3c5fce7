WITH registry AS (
  SELECT member_number, status, created_date, row_number() OVER (PARTITION BY member_number ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
    home_store DESC NULLS LAST, created_date DESC NULLS LAST, birth_month DESC NULLS LAST) AS place FROM member_registry WHERE member_number IS NOT NULL
), facts AS (
  SELECT customer_number AS member_number, order_date AS day, revenue AS store, 0 AS online, 0 AS partner, 0 AS discount FROM sell_out_lines
  UNION ALL SELECT member_number, purchased_on, 0, list_amount - discount_amount, 0, discount_amount FROM (SELECT DISTINCT * FROM online_purchases)
  UNION ALL SELECT member_number, redeemed_at::DATE, 0, 0, list_amount - discount_amount, discount_amount FROM (SELECT DISTINCT * FROM partner_redemptions)
  UNION ALL SELECT member_number, NULL, 0, 0, 0, 0 FROM registry WHERE place = 1
), sums AS (
  SELECT member_number, coalesce(sum(store), 0)::DECIMAL(28, 2) AS store_revenue, coalesce(sum(online), 0)::DECIMAL(28, 2) AS online_revenue,
    coalesce(sum(partner), 0)::DECIMAL(28, 2) AS partner_revenue, coalesce(sum(discount), 0)::DECIMAL(28, 2) AS discount_received,
    min(day) AS first_purchase_on, max(day) AS last_purchase_on
  FROM facts WHERE member_number IS NOT NULL GROUP BY member_number
)
SELECT s.member_number, r.status,
  CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS registration_date,
  s.* EXCLUDE (member_number)
FROM sums s LEFT JOIN registry r ON r.member_number = s.member_number AND r.place = 1
