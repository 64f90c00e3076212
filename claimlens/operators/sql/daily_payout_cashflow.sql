-- Completed payouts per day and vertical.
WITH v AS (SELECT ClaimReference, min(InsuranceVertical) AS insurance_vertical FROM raw_claims
           WHERE ClaimReference IS NOT NULL GROUP BY ClaimReference)
SELECT CAST(timezone('UTC', p.TransactionDate) AS DATE) AS day, v.insurance_vertical,
  coalesce(CAST(sum(CAST(p.PayoutAmount AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS paid_usd, count(*) AS payments,
  count(DISTINCT p.ClaimReference) AS claim_references
FROM raw_claim_payouts p LEFT JOIN v ON p.ClaimReference = v.ClaimReference
WHERE p.TransactionDate IS NOT NULL AND upper(p.PayoutStatus) LIKE '%COMPLETED%'
GROUP BY ALL
