-- Type-2 status history over distinct transitions.
SELECT ClaimId AS claim_id, CurrentStatusCategory AS status_category, CurrentStatusLabel AS status_label,
  timezone('UTC', TransitionDate) AS valid_from,
  timezone('UTC', lead(TransitionDate) OVER w) AS valid_to,
  row_number() OVER w = count(*) OVER (PARTITION BY ClaimId) AS is_current
FROM (SELECT DISTINCT ClaimId, ClaimReference, TransitionDate, TransitionType, CurrentStatusCategory, CurrentStatusLabel
      FROM raw_claim_logs WHERE ClaimId IS NOT NULL AND TransitionDate IS NOT NULL) d
WINDOW w AS (PARTITION BY ClaimId ORDER BY TransitionDate, CurrentStatusCategory NULLS FIRST,
  CurrentStatusLabel NULLS FIRST, TransitionType NULLS FIRST, ClaimReference NULLS FIRST)
