-- Members whose lines carry two or more distinct usable registration dates.
WITH l AS (SELECT customer_number, created_date, CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS reg FROM sell_out_lines WHERE customer_number IS NOT NULL)
SELECT customer_number, count(DISTINCT reg)::BIGINT AS dates, min(reg) AS earliest, max(reg) AS latest,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE created_date IS NOT NULL AND reg IS NULL)::BIGINT AS unreadable_lines
FROM l GROUP BY 1 HAVING count(DISTINCT reg) >= 2
