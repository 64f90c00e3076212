WITH finished AS (
  SELECT DISTINCT claim_id AS ClaimId FROM int_claim_master WHERE ops_is_terminal_status = 1
), told AS (
  SELECT ClaimId, (SELECT ClaimedAmount FROM raw_claim_estimates e WHERE e.ClaimId = f.ClaimId AND EstimatedAt IS NOT NULL AND ClaimedAmount IS NOT NULL
                   ORDER BY EstimatedAt DESC, ClaimedAmount DESC LIMIT 1)::DECIMAL(38, 6) AS claimed,
    (SELECT ReserveAmount FROM raw_claim_estimates e WHERE e.ClaimId = f.ClaimId AND EstimatedAt IS NOT NULL AND ReserveAmount IS NOT NULL
     ORDER BY EstimatedAt, ReserveAmount DESC LIMIT 1)::DECIMAL(38, 6) AS reserved
  FROM finished f
), payments AS (
  SELECT lower(ClaimReference) AS reference, PaymentReference,
    max(PayoutAmount::DECIMAL(38, 6)) FILTER (upper(PayoutStatus) LIKE '%COMPLETED%' AND upper(PayoutStatus) NOT LIKE '%NOT_COMPLETED%') AS usd,
    coalesce(bool_or(upper(PayoutStatus) LIKE '%REVERSED%'), false) AS reversed
  FROM raw_claim_payouts WHERE ClaimReference IS NOT NULL GROUP BY ALL
), net AS (
  SELECT reference, round(coalesce(sum(usd) FILTER (NOT reversed), 0), 2) AS usd FROM payments GROUP BY reference
), paid AS (
  SELECT ClaimId, sum(usd) AS paid FROM (SELECT DISTINCT ClaimId, lower(ClaimReference) AS reference FROM raw_claims) JOIN net USING (reference) GROUP BY ClaimId
), sums AS (
  SELECT (SELECT min(InsuranceVertical) FROM raw_claims c WHERE c.ClaimId = t.ClaimId) AS insurance_vertical, count(*) AS claims,
    sum(claimed)::DOUBLE AS claimed_usd, sum(reserved)::DOUBLE AS reserved_usd, coalesce(sum(paid), 0)::DOUBLE AS paid_usd,
    count(*) FILTER (round(coalesce(paid, 0), 2) > round(reserved, 2)) AS under_reserved_claims
  FROM told t LEFT JOIN paid USING (ClaimId) WHERE claimed IS NOT NULL AND reserved IS NOT NULL GROUP BY ALL
)
SELECT insurance_vertical, claims, claimed_usd, reserved_usd, paid_usd, paid_usd / nullif(claimed_usd, 0) AS paid_to_claimed,
  paid_usd / nullif(reserved_usd, 0) AS paid_to_reserved, under_reserved_claims
FROM sums
