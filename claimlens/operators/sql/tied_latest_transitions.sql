-- Claims whose latest transition time is shared by two or more rows.
WITH r AS (SELECT * FROM raw_claim_logs WHERE ClaimId IS NOT NULL AND TransitionDate IS NOT NULL),
m AS (SELECT ClaimId, max(TransitionDate) AS latest FROM r GROUP BY ClaimId)
SELECT r.ClaimId AS claim_id, timezone('UTC', m.latest) AS latest_ts, count(*) AS rows_at_latest,
  count(DISTINCT CurrentStatusCategory) AS categories_at_latest
FROM r JOIN m ON r.ClaimId = m.ClaimId AND r.TransitionDate = m.latest
GROUP BY r.ClaimId, m.latest HAVING count(*) >= 2
