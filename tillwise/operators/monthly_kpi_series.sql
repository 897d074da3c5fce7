-- Revenue, orders, customers, AOV and guest revenue share per booking month.
SELECT year::INTEGER AS year, month::INTEGER AS month, sum(revenue)::DECIMAL(28,2) AS revenue,
       count(DISTINCT invoice_number)::BIGINT AS orders,
       count(DISTINCT coalesce(customer_number, 'GUEST_' || invoice_number))::BIGINT AS customers,
       sum(revenue)::DOUBLE / nullif(count(DISTINCT invoice_number), 0) AS aov,
       100.0 * coalesce(sum(revenue) FILTER (WHERE customer_number IS NULL), 0)::DOUBLE / nullif(sum(revenue)::DOUBLE, 0) AS guest_revenue_pct
FROM sell_out_lines GROUP BY 1, 2
