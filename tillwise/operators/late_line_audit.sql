-- Lines arriving more than three days after the sale, per booking month.
WITH l AS (SELECT *, ((loaded_at AT TIME ZONE 'UTC')::DATE - order_date)::INTEGER AS lag_days FROM sell_out_lines)
SELECT year::INTEGER AS year, month::INTEGER AS month, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE lag_days > 3)::BIGINT AS late_lines,
       sum(revenue) FILTER (WHERE lag_days > 3)::DECIMAL(28,2) AS late_revenue,
       max(lag_days)::INTEGER AS max_lag_days, max(loaded_at) AS last_loaded_at
FROM l GROUP BY 1, 2
