-- The ten members with most net revenue per booking month.
WITH p AS (
  SELECT year, month, customer_number, sum(revenue) AS revenue, count(DISTINCT invoice_number) AS orders
  FROM sell_out_lines WHERE customer_number IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST, customer_number COLLATE C) AS rank FROM p
)
SELECT year::INTEGER AS year, month::INTEGER AS month, rank::INTEGER AS rank, customer_number,
       revenue::DECIMAL(28,2) AS revenue, orders::BIGINT AS orders
FROM r WHERE rank <= 10
