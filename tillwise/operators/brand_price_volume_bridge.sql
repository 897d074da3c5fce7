WITH products AS (
  SELECT sku,
    coalesce(sum(revenue) FILTER (year = 2022), 0) AS r0, coalesce(sum(revenue) FILTER (year = 2023), 0) AS r1,
    coalesce(sum(quantity) FILTER (year = 2022), 0) AS q0, coalesce(sum(quantity) FILTER (year = 2023), 0) AS q1
  FROM sell_out_lines WHERE month = 12 AND year IN (2022, 2023) GROUP BY sku
), effects AS (
  SELECT c.brand, r0, r1, q0 > 0 AND q1 > 0 AS both_months, r0::DOUBLE * (q1::DOUBLE / nullif(q0, 0) - 1) AS volume,
    r1::DOUBLE - r0::DOUBLE * q1::DOUBLE / nullif(q0, 0) AS price
  FROM products LEFT JOIN product_catalog c USING (sku)
)
SELECT brand, CAST(sum(r0) AS DECIMAL(28, 2)) AS base_revenue, CAST(sum(r1) AS DECIMAL(28, 2)) AS current_revenue,
  sum(CASE WHEN both_months THEN volume ELSE 0 END) AS volume_effect, sum(CASE WHEN both_months THEN price ELSE 0 END) AS price_effect,
  sum(CASE WHEN both_months THEN 0 ELSE (r1 - r0)::DOUBLE END) AS range_effect
FROM effects GROUP BY brand
