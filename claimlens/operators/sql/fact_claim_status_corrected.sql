-- Corrected status steps: days in the status to the next transition or the as-of date; one current row.
SELECT claim_id, claim_reference, transition_ts, TransitionType, status_category, status_label,
  step_sequence, prev_transition_ts,
  CAST(CASE WHEN step_sequence = claim_rows
            THEN date_diff('day', CAST(transition_ts AS DATE), DATE '@AS_OF@')
            ELSE date_diff('day', CAST(transition_ts AS DATE), CAST(next_transition_ts AS DATE)) END AS INTEGER) AS days_in_step,
  step_sequence = claim_rows AS is_current_step
FROM status_base
