-- Time in each status by entry type, over corrected steps.
SELECT status_category, lower(trim(TransitionType)) AS transition_type, count(*) AS steps, avg(days_in_step) AS avg_days,
  CAST(list_sort(list(days_in_step))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS INTEGER) AS median_days,
  max(days_in_step) AS max_days
FROM fact_claim_status WHERE days_in_step IS NOT NULL GROUP BY ALL
