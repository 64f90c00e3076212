-- Claims with the first failed rule; copies of a passing row after the first are duplicates.
SELECT ClaimId AS claim_id, reason IS NULL AS is_valid, reason FROM (
  SELECT ClaimId,
    CASE WHEN coalesce(NOT regexp_full_match(ClaimId, '[0-9a-f]{64}'), true) THEN 'bad_claim_id'
         WHEN ClaimReference IS NULL THEN 'missing_reference'
         WHEN ReportedDate IS NULL THEN 'missing_reported_date'
         WHEN PolicyStartDate > PolicyEndDate THEN 'bad_policy_period'
         WHEN row_number() OVER (PARTITION BY ClaimId, ClaimReference, QuoteId, InsuranceVertical, ClaimStatus,
           ClaimTypeCategory, ReportedDate, LossDate, PolicyStartDate, PolicyEndDate) > 1 THEN 'duplicate_row'
    END AS reason
  FROM raw_claims) r
