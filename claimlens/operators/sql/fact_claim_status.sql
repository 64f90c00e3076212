-- Status steps: days since the previous transition; all rows at the latest time are current.
SELECT claim_id, claim_reference, transition_ts, TransitionType, status_category, status_label,
  step_sequence, prev_transition_ts,
  CAST(date_diff('day', CAST(prev_transition_ts AS DATE), CAST(transition_ts AS DATE)) AS INTEGER) AS days_in_step,
  transition_ts = claim_last_ts AS is_current_step
FROM status_base
