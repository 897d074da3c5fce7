-- Versioned member history with validity intervals.
WITH v AS (SELECT DISTINCT * FROM member_registry),
o AS (
  SELECT *, row_number() OVER w AS rn,
         lag(created_date) OVER w AS p_c, lag(birth_month) OVER w AS p_b, lag(home_store) OVER w AS p_h, lag(status) OVER w AS p_s
  FROM v WINDOW w AS (PARTITION BY member_number ORDER BY updated_at NULLS FIRST, status NULLS FIRST, home_store NULLS FIRST,
                      created_date NULLS FIRST, birth_month NULLS FIRST)
), k AS (
  SELECT * FROM o
  WHERE rn = 1 OR NOT (created_date IS NOT DISTINCT FROM p_c AND birth_month IS NOT DISTINCT FROM p_b
                       AND home_store IS NOT DISTINCT FROM p_h AND status IS NOT DISTINCT FROM p_s)
)
SELECT member_number, created_date, birth_month, home_store, status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY member_number ORDER BY updated_at NULLS FIRST, status NULLS FIRST,
                              home_store NULLS FIRST, created_date NULLS FIRST, birth_month NULLS FIRST) AS valid_to,
       valid_to IS NULL AS is_current
FROM k
