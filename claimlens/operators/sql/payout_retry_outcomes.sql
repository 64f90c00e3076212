-- References with a failed attempt.
WITH r AS (SELECT * FROM raw_claim_payouts WHERE ClaimReference IS NOT NULL),
f AS (SELECT ClaimReference, min(TransactionDate) AS first_fail FROM r WHERE upper(PayoutStatus) LIKE '%FAIL%' GROUP BY ClaimReference)
SELECT r.ClaimReference AS claim_reference, count(DISTINCT PaymentReference) AS attempts,
  count(DISTINCT CASE WHEN upper(PayoutStatus) LIKE '%FAIL%' THEN PaymentReference END) AS failed_attempts,
  timezone('UTC', min(f.first_fail)) AS first_failure_ts,
  coalesce(bool_or(upper(PayoutStatus) LIKE '%COMPLETED%' AND TransactionDate > f.first_fail), false) AS completed_after_failure
FROM r JOIN f ON r.ClaimReference = f.ClaimReference
GROUP BY r.ClaimReference
HAVING count(DISTINCT CASE WHEN upper(PayoutStatus) LIKE '%FAIL%' THEN PaymentReference END) > 0
