-- Claim facts with policy-coverage flags (DuckDB dialect, over raw_claims).
SELECT
  ClaimId AS claim_id, ClaimReference AS claim_reference, QuoteId AS quote_id,
  InsuranceVertical AS insurance_vertical, ClaimStatus AS claim_status,
  ClaimTypeCategory AS claim_type_category, ReportedDate AS reported_date, LossDate AS loss_date,
  PolicyStartDate AS policy_start_date, PolicyEndDate AS policy_end_date,
  coalesce(ReportedDate BETWEEN PolicyStartDate AND PolicyEndDate, false) AS report_date_within_policy,
  coalesce(LossDate BETWEEN PolicyStartDate AND PolicyEndDate, false) AS loss_date_within_policy,
  coalesce(PolicyEndDate >= DATE '@AS_OF@', false) AS is_current
FROM raw_claims
