-- Payout rows whose claim reference matches no claim.
SELECT ClaimReference AS claim_reference, count(*) AS rows,
  count(CASE WHEN upper(PayoutStatus) LIKE '%COMPLETED%' THEN 1 END) AS completed_rows,
  coalesce(CAST(sum(CASE WHEN upper(PayoutStatus) LIKE '%COMPLETED%' THEN CAST(PayoutAmount AS DECIMAL(38,6)) END) AS DOUBLE), 0.0) AS completed_amount_usd
FROM raw_claim_payouts p
WHERE ClaimReference IS NULL OR NOT EXISTS (SELECT 1 FROM raw_claims c WHERE c.ClaimReference = p.ClaimReference)
GROUP BY ClaimReference
