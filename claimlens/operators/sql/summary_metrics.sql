  count(*) AS total_claims,
  CAST(round(CAST(CAST(avg(ops_time_to_latest_status) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_resolution_days,
  CAST(round(CAST(CAST(avg(ops_total_steps_count) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_workflow_steps,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(ops_reached_settled_flag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS settled_rate_pct,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(fin_has_completed_payout_flag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS payout_rate_pct,
  CAST(round(sum(CAST(fin_total_payout_amount_usd AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_payout_usd,
  CAST(round(CAST(CAST(avg(ops_days_in_latest_step) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_days_current_status,
  CAST(round(CAST(CAST(avg(ops_cnt_doc_missing_status) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_doc_friction,
  count(CASE WHEN ops_days_in_latest_step > 14 AND ops_is_terminal_status = 0 THEN 1 END) AS claims_stuck_14days
