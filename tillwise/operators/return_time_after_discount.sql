WITH visits AS (
  SELECT member_number, purchased_on, bool_or(discount_amount > 0) AS discounted FROM online_purchases GROUP BY ALL
), waits AS (
  SELECT discounted, lead(purchased_on) OVER (PARTITION BY member_number ORDER BY purchased_on) AS following, purchased_on FROM visits
), lengths AS (
  SELECT discounted, following IS NOT NULL AS ended, coalesce(following, (SELECT max(purchased_on) FROM online_purchases)) - purchased_on AS days FROM waits
), ends AS (
  SELECT discounted, days, count(*) AS returned FROM lengths WHERE ended GROUP BY ALL
), risks AS (
  SELECT e.discounted, e.days, e.returned, count(*) AS at_risk FROM ends e JOIN lengths l ON l.discounted = e.discounted AND l.days >= e.days GROUP BY ALL
)
SELECT discounted, days, at_risk, returned,
  100 * product(1 - returned / at_risk) OVER (PARTITION BY discounted ORDER BY days) AS still_away_pct
FROM risks
