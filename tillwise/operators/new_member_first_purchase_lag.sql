-- Days from registration to the first purchase on or after it, per member.
WITH l AS (SELECT customer_number, order_date, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines WHERE customer_number IS NOT NULL),
r AS (SELECT customer_number, min(reg) AS registration_date FROM l GROUP BY 1 HAVING min(reg) IS NOT NULL)
SELECT r.customer_number AS customer_id, r.registration_date,
       min(l.order_date) FILTER (WHERE l.order_date >= r.registration_date) AS first_purchase_date,
       (min(l.order_date) FILTER (WHERE l.order_date >= r.registration_date) - r.registration_date)::INTEGER AS days_to_first_purchase,
       bool_or(l.order_date < r.registration_date) AS bought_before
FROM r JOIN l ON l.customer_number = r.customer_number GROUP BY 1, 2
