-- Timeline of chosen claims: those with conflicting raw versions or tied latest transitions.
WITH chosen AS (
  SELECT ClaimId FROM (SELECT DISTINCT * FROM raw_claims) d GROUP BY ClaimId HAVING count(*) >= 2
  UNION
  SELECT ClaimId FROM (
    SELECT r.ClaimId FROM raw_claim_logs r
    JOIN (SELECT ClaimId, max(TransitionDate) AS latest FROM raw_claim_logs
          WHERE ClaimId IS NOT NULL AND TransitionDate IS NOT NULL GROUP BY ClaimId) m
      ON r.ClaimId = m.ClaimId AND r.TransitionDate = m.latest
    GROUP BY r.ClaimId HAVING count(*) >= 2) t),
refs AS (SELECT DISTINCT c.ClaimId, c.ClaimReference FROM raw_claims c JOIN chosen USING (ClaimId)
         WHERE c.ClaimReference IS NOT NULL)
SELECT l.ClaimId AS claim_id, timezone('UTC', l.TransitionDate) AS event_ts, 'status' AS source,
  l.CurrentStatusCategory AS status, l.CurrentStatusLabel AS detail, CAST(NULL AS DOUBLE) AS amount_usd
FROM raw_claim_logs l JOIN chosen USING (ClaimId)
UNION ALL
SELECT refs.ClaimId, timezone('UTC', p.TransactionDate), 'payout', p.PayoutStatus, p.PaymentReference,
  CAST(p.PayoutAmount AS DOUBLE)
FROM raw_claim_payouts p JOIN refs ON p.ClaimReference = refs.ClaimReference
