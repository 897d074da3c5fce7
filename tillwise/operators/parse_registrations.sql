-- Every line with its registration date read leniently.
SELECT *, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS registration_date FROM sell_out_lines
