-- Customers, orders, revenue and AOV per segment in 2022-12 and 2023-12 with yoy.
WITH l AS (
  SELECT *, coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines
), dim AS (
  SELECT customer_id, min(reg) AS reg FROM l WHERE customer_id IS NOT NULL GROUP BY 1
), seg AS (
  SELECT l.year, l.month, l.region, l.revenue, l.invoice_number, l.customer_id,
    CASE WHEN l.promotion_name IN ('10% new member', 'Birthday discount program') THEN 'Target Promotion'
         WHEN l.promotion_name IS NOT NULL THEN 'Other Promotion' ELSE 'No Promotion' END AS promo_category,
    CASE WHEN d.reg IS NULL THEN 'Non-member'
         WHEN year(d.reg) = l.year AND month(d.reg) = l.month THEN 'New member'
         WHEN d.reg < make_date(l.year, l.month, 1) THEN 'Old member'
         ELSE 'Other' END AS dynamic_customer_type
  FROM l LEFT JOIN dim d ON l.customer_id = d.customer_id
), monthly AS (
  SELECT year, month, region, promo_category, dynamic_customer_type,
         sum(revenue) AS revenue, count(DISTINCT invoice_number) AS orders
  FROM seg GROUP BY 1, 2, 3, 4, 5
), g AS (
  SELECT dynamic_customer_type,
    count(DISTINCT customer_id) FILTER (WHERE year = 2022 AND month = 12) AS bcu,
    count(DISTINCT customer_id) FILTER (WHERE year = 2023 AND month = 12) AS ccu,
    count(DISTINCT invoice_number) FILTER (WHERE year = 2022 AND month = 12) AS bo,
    count(DISTINCT invoice_number) FILTER (WHERE year = 2023 AND month = 12) AS co,
    sum(revenue) FILTER (WHERE year = 2022 AND month = 12) AS br,
    sum(revenue) FILTER (WHERE year = 2023 AND month = 12) AS cr
  FROM seg WHERE (year = 2022 AND month = 12) OR (year = 2023 AND month = 12)
  GROUP BY 1
), a AS (SELECT *, br::DOUBLE / nullif(bo, 0) AS ba, cr::DOUBLE / nullif(co, 0) AS ca FROM g)
SELECT dynamic_customer_type, bcu::BIGINT AS base_customers, ccu::BIGINT AS current_customers,
  100.0 * (ccu - bcu) / nullif(bcu, 0)::DOUBLE AS customers_yoy,
  bo::BIGINT AS base_orders, co::BIGINT AS current_orders, 100.0 * (co - bo) / nullif(bo, 0)::DOUBLE AS orders_yoy,
  br::DECIMAL(28,2) AS base_revenue, cr::DECIMAL(28,2) AS current_revenue,
  100.0 * (cr::DOUBLE - br::DOUBLE) / nullif(br::DOUBLE, 0) AS revenue_yoy,
  ba AS base_aov, ca AS current_aov, 100.0 * (ca - ba) / nullif(ba, 0) AS aov_yoy
FROM a
