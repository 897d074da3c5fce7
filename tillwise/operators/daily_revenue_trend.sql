-- Revenue, orders and units per sale day and region.
SELECT order_date, region, sum(revenue)::DECIMAL(28,2) AS revenue, count(DISTINCT invoice_number)::BIGINT AS orders,
       sum(quantity)::BIGINT AS units
FROM sell_out_lines GROUP BY 1, 2
