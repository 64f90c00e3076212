-- Resolution-day quantiles of terminal claims at rank ceil(q*n) (the sketch is exact at this size).
SELECT insurance_vertical, claim_type_category, count(*) AS resolved_claims,
  CAST(list_sort(list(ops_time_to_latest_status))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS INTEGER) AS p50_days,
  CAST(list_sort(list(ops_time_to_latest_status))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS INTEGER) AS p90_days
FROM int_claim_master WHERE ops_is_terminal_status = 1 AND ops_time_to_latest_status IS NOT NULL
GROUP BY insurance_vertical, claim_type_category
