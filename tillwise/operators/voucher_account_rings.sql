WITH RECURSIVE phones AS (
  SELECT DISTINCT member_number, device_id FROM partner_redemptions
  WHERE member_number IS NOT NULL AND device_id IS NOT NULL
), links AS (
  SELECT DISTINCT p.member_number AS a, q.member_number AS b FROM phones p JOIN phones q USING (device_id)
), reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), rings AS (
  SELECT a AS member_number, min(b) AS ring_id, count(DISTINCT b) AS ring_members FROM reached GROUP BY a HAVING count(DISTINCT b) > 1
), uses AS (
  SELECT ring_id, count(DISTINCT redemption_id) AS n, sum(discount_amount) AS discount
  FROM (SELECT DISTINCT * FROM partner_redemptions WHERE promotion_name = '10% new member') JOIN rings USING (member_number) GROUP BY ring_id
)
SELECT member_number, ring_id, ring_members, coalesce(n, 0) AS welcome_redemptions, CAST(coalesce(discount, 0) AS DECIMAL(28, 2)) AS welcome_discount
FROM rings LEFT JOIN uses USING (ring_id)
