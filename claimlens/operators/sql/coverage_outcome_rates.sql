-- Outcomes inside and outside cover per vertical, over the corrected master.
SELECT insurance_vertical,
  coalesce(reported_date BETWEEN policy_start_date AND policy_end_date, false) AS report_in_policy,
  coalesce(loss_date BETWEEN policy_start_date AND policy_end_date, false) AS loss_in_policy,
  count(*) AS claims,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(ops_reached_settled_flag) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS settled_rate_pct,
  CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg(CASE WHEN lower(trim(ops_latest_status_category)) = 'declined' THEN 1 ELSE 0 END) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS declined_rate_pct,
  CAST(round(sum(CAST(fin_total_payout_amount_usd AS DECIMAL(38,6))), 2) AS DOUBLE) AS paid_usd
FROM int_claim_master GROUP BY ALL
