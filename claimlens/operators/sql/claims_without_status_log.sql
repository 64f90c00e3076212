-- Claims with no transition, and whether a payout exists for their references.
SELECT ClaimId AS claim_id, count(*) AS raw_rows,
  bool_or(ClaimReference IS NOT NULL AND EXISTS (SELECT 1 FROM raw_claim_payouts p WHERE p.ClaimReference = c.ClaimReference)) AS has_payout
FROM raw_claims c
WHERE NOT EXISTS (SELECT 1 FROM raw_claim_logs l WHERE l.ClaimId = c.ClaimId)
GROUP BY ClaimId
