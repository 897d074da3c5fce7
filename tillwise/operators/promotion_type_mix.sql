-- Revenue, lines and invoices per promotion type and booking month.
SELECT x.year::INTEGER AS year, x.month::INTEGER AS month,
       CASE WHEN x.promotion_name IS NULL THEN 'none' ELSE coalesce(p.promo_type, 'unlisted') END AS promo_type,
       sum(x.revenue)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS lines, count(DISTINCT x.invoice_number)::BIGINT AS invoices
FROM sell_out_lines x LEFT JOIN promotion_master p ON x.promotion_name = p.promotion_name
GROUP BY 1, 2, 3
