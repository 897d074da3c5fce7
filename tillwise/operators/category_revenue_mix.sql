-- Revenue and units per product category and booking year with yearly share.
WITH g AS (
  SELECT x.year, p.category, sum(x.revenue) AS revenue, sum(x.quantity) AS units
  FROM sell_out_lines x LEFT JOIN product_catalog p ON x.sku = p.sku GROUP BY 1, 2
)
SELECT year::INTEGER AS year, category, revenue::DECIMAL(28,2) AS revenue, units::BIGINT AS units,
       100.0 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year), 0)::DOUBLE AS share_pct
FROM g
