-- Lines loaded more than once: groups equal in all columns but the load time.
SELECT invoice_number, line_no, order_date, year, month, customer_number, created_date, region, store_code, brand, sku,
       promotion_name, revenue, quantity, count(*)::BIGINT AS copies, count(DISTINCT loaded_at)::BIGINT AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM sell_out_lines GROUP BY ALL HAVING count(*) > 1
