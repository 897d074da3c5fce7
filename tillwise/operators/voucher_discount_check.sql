-- Effective against nominal discount of each membership voucher per booking month.
WITH v AS (
  SELECT x.year, x.month, x.promotion_name, x.quantity, x.revenue, p.list_price
  FROM sell_out_lines x LEFT JOIN product_catalog p ON x.sku = p.sku
  WHERE x.promotion_name IN ('10% new member', 'Birthday discount program')
    AND x.revenue > 0 AND x.quantity > 0
), g AS (
  SELECT year, month, promotion_name,
         count(*) AS lines,
         count(*) FILTER (WHERE list_price IS NULL) AS unpriced_lines,
         sum(quantity) FILTER (WHERE list_price IS NOT NULL) AS priced_units,
         sum(revenue) FILTER (WHERE list_price IS NOT NULL) AS priced_revenue,
         sum(quantity * list_price) AS list_value
  FROM v GROUP BY 1, 2, 3
)
SELECT g.year::INTEGER AS year, g.month::INTEGER AS month, g.promotion_name,
       g.lines::BIGINT AS lines, g.unpriced_lines::BIGINT AS unpriced_lines,
       g.priced_units::BIGINT AS priced_units, g.priced_revenue::DECIMAL(28,2) AS priced_revenue,
       g.list_value::DECIMAL(28,2) AS list_value,
       100.0 - 100.0 * g.priced_revenue::DOUBLE / nullif(g.list_value::DOUBLE, 0) AS effective_discount_pct,
       m.discount_pct AS nominal_discount_pct,
       100.0 - 100.0 * g.priced_revenue::DOUBLE / nullif(g.list_value::DOUBLE, 0) - m.discount_pct AS discount_gap_pct
FROM g LEFT JOIN promotion_master m ON g.promotion_name = m.promotion_name
