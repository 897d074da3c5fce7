-- Every line with its promotion category.
SELECT *, CASE WHEN promotion_name IN ('10% new member', 'Birthday discount program') THEN 'Target Promotion'
               WHEN promotion_name IS NOT NULL THEN 'Other Promotion' ELSE 'No Promotion' END AS promo_category
FROM sell_out_lines
