-- Days in each status and how many of its claims were paid, one list of days per group.
WITH paired AS (
  FROM int_claim_master LEFT JOIN fact_claim_status USING (claim_id)
  SELECT insurance_vertical, status_category, is_current_step, claim_id, days_in_step, fin_has_completed_payout_flag = 1 AS paid
), pooled AS (
  SELECT insurance_vertical, status_category, is_current_step, list(days_in_step) AS days,
    count(DISTINCT claim_id) AS claims, count(DISTINCT claim_id) FILTER (paid) AS paid_claims
  FROM paired GROUP BY ALL
)
SELECT insurance_vertical, status_category, is_current_step, list_avg(days) AS avg_days_in_status,
  list_aggregate(days, 'quantile_disc', 0.5)::INTEGER AS median_days_in_status,
  list_aggregate(days, 'quantile_disc', 0.95)::INTEGER AS p95_days_in_status,
  claims AS claims_in_status, paid_claims::DOUBLE * @RATE@::DOUBLE / claims::DOUBLE AS payout_completion_rate_pct
FROM pooled
