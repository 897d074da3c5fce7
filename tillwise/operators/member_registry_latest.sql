-- Each member's latest exported version with its parsed registration date.
WITH v AS (SELECT DISTINCT * FROM member_registry),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_number ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
         home_store DESC NULLS LAST, created_date DESC NULLS LAST, birth_month DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY member_number) AS versions
  FROM v
), latest AS (
  SELECT member_number, created_date,
         CASE WHEN regexp_full_match(trim(created_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(created_date), '%m/%d/%Y')::DATE END AS registration_date,
         birth_month, home_store, status, updated_at, versions::BIGINT AS versions
  FROM ranked WHERE rn = 1
)
SELECT * FROM latest
