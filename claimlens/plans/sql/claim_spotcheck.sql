-- Master rows of the review claims: conflicting raw versions or tied latest transitions.
WITH chosen AS (
  SELECT ClaimId FROM (SELECT DISTINCT * FROM raw_claims) d GROUP BY ClaimId HAVING count(*) >= 2
  UNION
  SELECT ClaimId FROM (
    SELECT r.ClaimId FROM raw_claim_logs r
    JOIN (SELECT ClaimId, max(TransitionDate) AS latest FROM raw_claim_logs
          WHERE ClaimId IS NOT NULL AND TransitionDate IS NOT NULL GROUP BY ClaimId) m
      ON r.ClaimId = m.ClaimId AND r.TransitionDate = m.latest
    GROUP BY r.ClaimId HAVING count(*) >= 2) t)
SELECT * FROM int_claim_master WHERE claim_id IN (SELECT ClaimId FROM chosen)
