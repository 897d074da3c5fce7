-- Every line with its first data problem, NULL when usable.
SELECT *, CASE WHEN invoice_number IS NULL THEN 'missing invoice'
               WHEN revenue IS NULL THEN 'missing amount'
               WHEN year IS NULL OR month IS NULL THEN 'missing period'
               WHEN created_date IS NOT NULL
                    AND (CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                              THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END) IS NULL
               THEN 'bad registration date' END AS issue
FROM sell_out_lines
