WITH lines AS (
  SELECT *, order_date BETWEEN '2022-12-01' AND '2022-12-31' AS past, order_date BETWEEN '2023-12-01' AND '2023-12-31' AS now
  FROM sell_out_lines WHERE revenue > 0 AND customer_number IS NOT NULL
), registered AS (
  SELECT customer_number, min(CASE WHEN regexp_matches(trim(created_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
    THEN try_strptime(trim(created_date), '%m/%d/%Y') END) BETWEEN '2022-12-01' AND '2022-12-31' AS is_new
  FROM sell_out_lines WHERE customer_number IS NOT NULL GROUP BY customer_number
), members AS (
  SELECT customer_number, count(DISTINCT invoice_number) FILTER (past) AS orders, coalesce(bool_or(now), false)::INT AS returned,
    coalesce(sum(revenue) FILTER (now), 0)::DOUBLE AS revenue,
    list(DISTINCT promotion_name) FILTER (past AND promotion_name IN ('10% new member', 'Birthday discount program')) AS vouchers
  FROM lines GROUP BY customer_number HAVING bool_or(past)
), placed AS (
  SELECT members.*, coalesce(is_new, false) AS is_new FROM members LEFT JOIN registered USING (customer_number)
), others AS (
  SELECT orders, is_new, avg(returned) AS returned, avg(revenue) AS revenue FROM placed WHERE vouchers IS NULL GROUP BY orders, is_new
), users AS (
  SELECT v.name AS voucher, p.*, o.orders IS NOT NULL AS matched, o.returned AS like_returned, o.revenue AS like_revenue
  FROM (VALUES ('10% new member'), ('Birthday discount program')) v(name)
  JOIN placed p ON list_contains(p.vouchers, v.name) LEFT JOIN others o ON p.orders = o.orders AND p.is_new = o.is_new
)
SELECT v.name AS promotion_name, count(u.voucher) AS users, count(*) FILTER (matched) AS matched_users,
  100 * avg(returned) FILTER (matched) AS user_return_pct, 100 * avg(like_returned) FILTER (matched) AS similar_return_pct,
  avg(revenue) FILTER (matched) AS user_revenue, avg(like_revenue) FILTER (matched) AS similar_revenue
FROM (VALUES ('10% new member'), ('Birthday discount program')) v(name) LEFT JOIN users u ON u.voucher = v.name GROUP BY v.name
