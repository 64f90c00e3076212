-- Cohorts by reported month and vertical, over the corrected master.
SELECT CAST(date_trunc('month', reported_date) AS DATE) AS report_month, insurance_vertical, count(*) AS claims,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(ops_reached_settled_flag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS settled_rate_pct,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(fin_has_completed_payout_flag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS payout_rate_pct,
  CAST(round(sum(CAST(fin_total_payout_amount_usd AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_payout_usd,
  CAST(round(CAST(CAST(avg(ops_time_to_latest_status) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_resolution_days
FROM int_claim_master GROUP BY ALL
