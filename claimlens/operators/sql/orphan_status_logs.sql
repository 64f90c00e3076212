-- Transitions whose claim id matches no claim.
SELECT ClaimId AS claim_id, count(*) AS rows, timezone('UTC', min(TransitionDate)) AS first_transition_ts,
  timezone('UTC', max(TransitionDate)) AS last_transition_ts
FROM raw_claim_logs l
WHERE ClaimId IS NULL OR NOT EXISTS (SELECT 1 FROM raw_claims c WHERE c.ClaimId = l.ClaimId)
GROUP BY ClaimId
