-- Payment references completed two or more times within a claim reference.
SELECT ClaimReference AS claim_reference, PaymentReference AS payment_reference, count(*) AS completed_rows,
  CAST(sum(CAST(PayoutAmount AS DECIMAL(38,6))) AS DOUBLE) AS summed_amount_usd, max(PayoutAmount) AS max_amount_usd
FROM raw_claim_payouts
WHERE PaymentReference IS NOT NULL AND upper(PayoutStatus) LIKE '%COMPLETED%'
GROUP BY ClaimReference, PaymentReference HAVING count(*) >= 2
