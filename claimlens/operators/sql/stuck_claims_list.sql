-- Master rows behind the stuck alert.
SELECT claim_id, claim_reference, insurance_vertical, ops_latest_status_category, ops_latest_status_label,
  ops_days_in_latest_step, ops_last_transition_ts
FROM int_claim_master WHERE ops_is_terminal_status = 0 AND ops_days_in_latest_step > 14
