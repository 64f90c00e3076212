-- Status transitions renamed, times as UTC wall-clock, sequenced per claim.
SELECT *,
  CAST(row_number() OVER w AS INTEGER) AS step_sequence,
  lag(transition_ts) OVER w AS prev_transition_ts,
  lead(transition_ts) OVER w AS next_transition_ts,
  max(transition_ts) OVER (PARTITION BY claim_id) AS claim_last_ts,
  count(*) OVER (PARTITION BY claim_id) AS claim_rows
FROM (
  SELECT ClaimId AS claim_id, ClaimReference AS claim_reference,
    timezone('UTC', TransitionDate) AS transition_ts, TransitionType,
    CurrentStatusCategory AS status_category, CurrentStatusLabel AS status_label
  FROM raw_claim_logs) b
WINDOW w AS (PARTITION BY claim_id ORDER BY transition_ts ASC NULLS FIRST,
  status_category ASC NULLS FIRST, status_label ASC NULLS FIRST,
  TransitionType ASC NULLS FIRST, claim_reference ASC NULLS FIRST)
