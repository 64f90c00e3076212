-- Steps, days per step, resolution days, settled rate and document friction per vertical.
SELECT insurance_vertical,
  CAST(round(CAST(CAST(avg(ops_total_steps_count) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_steps_per_claim,
  CAST(round(CAST(CAST(avg(CAST(date_diff('day', CAST(ops_first_transition_ts AS DATE), CAST(ops_last_transition_ts AS DATE)) AS DOUBLE)
        / CAST(nullif(ops_total_steps_count @GAPS@, 0) AS DOUBLE)) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_days_between_steps,
  CAST(round(CAST(CAST(avg(ops_time_to_latest_status) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_resolution_days,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(ops_reached_settled_flag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS settled_rate_pct,
  CAST(round(CAST(CAST(avg(ops_cnt_doc_missing_status) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_doc_friction
FROM int_claim_master
GROUP BY insurance_vertical
