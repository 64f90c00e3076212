-- Distinct transitions with first landing time and copies.
SELECT ClaimId AS claim_id, ClaimReference AS claim_reference, timezone('UTC', TransitionDate) AS transition_ts,
  TransitionType AS transition_type, CurrentStatusCategory AS status_category, CurrentStatusLabel AS status_label,
  timezone('UTC', min(IngestedAt)) AS first_ingested_at, count(*) AS copies
FROM raw_claim_logs GROUP BY ALL
