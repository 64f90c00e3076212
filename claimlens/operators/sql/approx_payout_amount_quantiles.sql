-- Paid amount quantiles per vertical at rank ceil(q*n) (the sketch is exact at this size).
SELECT insurance_vertical, count(*) AS paid_claims,
  list_sort(list(fin_total_payout_amount_usd))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50_usd,
  list_sort(list(fin_total_payout_amount_usd))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90_usd,
  list_sort(list(fin_total_payout_amount_usd))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99_usd
FROM int_claim_master WHERE fin_has_completed_payout_flag = 1 AND fin_total_payout_amount_usd IS NOT NULL
GROUP BY insurance_vertical
