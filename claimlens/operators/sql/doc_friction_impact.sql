-- Outcomes by document-friction bucket per vertical, over the corrected master.
SELECT insurance_vertical,
  CASE WHEN ops_cnt_doc_missing_status >= 3 THEN '3+' ELSE CAST(ops_cnt_doc_missing_status AS VARCHAR) END AS friction_bucket,
  count(*) AS claims,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(ops_reached_settled_flag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS settled_rate_pct,
  CAST(round(CAST(CAST(avg(ops_time_to_latest_status) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_resolution_days,
  CAST(round(CAST(CAST(avg(fin_total_payout_amount_usd) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_payout_usd
FROM int_claim_master GROUP BY ALL
