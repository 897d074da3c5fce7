-- Rows, NULLs, distinct values and unreadable values per column.
WITH s AS (SELECT * FROM sell_out_lines)
SELECT column_name, rows::BIGINT AS rows, nulls::BIGINT AS nulls, distinct_values::BIGINT AS distinct_values, unreadable::BIGINT AS unreadable
FROM (
  SELECT 'invoice_number' AS column_name, count(*) AS rows, count(*) - count(invoice_number) AS nulls, count(DISTINCT invoice_number) AS distinct_values, 0 AS unreadable FROM s
  UNION ALL SELECT 'line_no', count(*), count(*) - count(line_no), count(DISTINCT line_no), 0 FROM s
  UNION ALL SELECT 'order_date', count(*), count(*) - count(order_date), count(DISTINCT order_date), 0 FROM s
  UNION ALL SELECT 'year', count(*), count(*) - count(year), count(DISTINCT year),
     count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND (year <> year(order_date) OR month <> month(order_date))) FROM s
  UNION ALL SELECT 'month', count(*), count(*) - count(month), count(DISTINCT month), 0 FROM s
  UNION ALL SELECT 'customer_number', count(*), count(*) - count(customer_number), count(DISTINCT customer_number), 0 FROM s
  UNION ALL SELECT 'created_date', count(*), count(*) - count(created_date), count(DISTINCT created_date),
     count(*) FILTER (WHERE created_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END) IS NULL) FROM s
  UNION ALL SELECT 'region', count(*), count(*) - count(region), count(DISTINCT region), 0 FROM s
  UNION ALL SELECT 'store_code', count(*), count(*) - count(store_code), count(DISTINCT store_code), 0 FROM s
  UNION ALL SELECT 'brand', count(*), count(*) - count(brand), count(DISTINCT brand), 0 FROM s
  UNION ALL SELECT 'sku', count(*), count(*) - count(sku), count(DISTINCT sku), 0 FROM s
  UNION ALL SELECT 'promotion_name', count(*), count(*) - count(promotion_name), count(DISTINCT promotion_name), 0 FROM s
  UNION ALL SELECT 'revenue', count(*), count(*) - count(revenue), count(DISTINCT revenue), 0 FROM s
  UNION ALL SELECT 'quantity', count(*), count(*) - count(quantity), count(DISTINCT quantity), 0 FROM s
  UNION ALL SELECT 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at), 0 FROM s
)
