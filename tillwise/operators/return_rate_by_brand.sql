-- Returned lines, units and revenue per brand and booking year.
SELECT year::INTEGER AS year, brand, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE revenue < 0)::BIGINT AS return_lines,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)::BIGINT AS returned_units,
       sum(revenue) FILTER (WHERE revenue > 0)::DECIMAL(28,2) AS gross_revenue,
       (-sum(revenue) FILTER (WHERE revenue < 0))::DECIMAL(28,2) AS returned_revenue,
       100.0 * (-sum(revenue) FILTER (WHERE revenue < 0))::DOUBLE / nullif(sum(revenue) FILTER (WHERE revenue > 0)::DOUBLE, 0) AS return_pct
FROM sell_out_lines GROUP BY 1, 2
