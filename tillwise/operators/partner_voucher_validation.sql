WITH uses AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM partner_redemptions)
), records AS (
  SELECT u.id, r.*, row_number() OVER (PARTITION BY u.id ORDER BY updated_at DESC, status DESC NULLS LAST, home_store DESC NULLS LAST,
    created_date DESC NULLS LAST, r.birth_month DESC NULLS LAST) AS place
  FROM uses u JOIN member_registry r ON r.member_number = u.member_number AND r.updated_at <= u.redeemed_at
), judged AS (
  SELECT u.*, r.status, r.birth_month, CAST(CASE WHEN regexp_matches(trim(r.created_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN try_strptime(trim(r.created_date), '%m/%d/%Y') END AS DATE) AS registered,
    EXISTS (FROM uses e WHERE e.member_number = u.member_number AND e.promotion_name = u.promotion_name AND e.redeemed_at < u.redeemed_at) AS again,
    EXISTS (FROM uses e WHERE e.member_number = u.member_number AND e.promotion_name = u.promotion_name AND e.redeemed_at < u.redeemed_at
      AND year(e.redeemed_at) = year(u.redeemed_at)) AS again_in_year
  FROM uses u LEFT JOIN records r ON r.id = u.id AND r.place = 1
)
SELECT redemption_id, redeemed_at, member_number, promotion_name, status, birth_month, registered AS registration_date,
  CASE promotion_name
    WHEN '10% new member' THEN CASE
      WHEN registered IS NULL THEN 'Non-member Welcome Voucher Abuse'
      WHEN redeemed_at::DATE - registered > 15 THEN 'Policy Violation: Late Welcome code'
      WHEN redeemed_at::DATE < registered THEN 'Used before registration'
      WHEN again THEN 'Policy Violation: Multiple Usage' END
    WHEN 'Birthday discount program' THEN CASE
      WHEN registered IS NULL THEN 'Non-member Birthday Voucher Abuse'
      WHEN redeemed_at::DATE < registered THEN 'Used before registration'
      WHEN birth_month IS NULL THEN 'Birth month unknown'
      WHEN month(redeemed_at) <> birth_month THEN 'Outside birth month'
      WHEN again_in_year THEN 'Repeat use in year' END END AS reason
FROM judged
