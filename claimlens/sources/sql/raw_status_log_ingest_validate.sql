-- Transitions with the first failed rule; the earliest-landed copy of a passing row is kept.
SELECT ClaimId AS claim_id, timezone('UTC', TransitionDate) AS transition_ts, timezone('UTC', IngestedAt) AS ingested_at,
  reason IS NULL AS is_valid, reason FROM (
  SELECT ClaimId, TransitionDate, IngestedAt,
    CASE WHEN coalesce(NOT regexp_full_match(ClaimId, '[0-9a-f]{64}'), true) THEN 'bad_claim_id'
         WHEN TransitionDate IS NULL THEN 'missing_time'
         WHEN CurrentStatusCategory IS NULL THEN 'missing_category'
         WHEN row_number() OVER (PARTITION BY ClaimId, ClaimReference, TransitionDate, TransitionType,
           CurrentStatusCategory, CurrentStatusLabel ORDER BY IngestedAt) > 1 THEN 'duplicate_row'
    END AS reason
  FROM raw_claim_logs) r
