-- Per-reference payout rollup; completed amounts summed exactly as decimals.
SELECT claim_reference,
  1 AS has_any_payout_flag,
  CAST(max(CASE WHEN done THEN 1 ELSE 0 END) AS INTEGER) AS has_completed_payout_flag,
  CAST(sum(CASE WHEN done THEN CAST(payout_amount_usd AS DECIMAL(38,6)) ELSE CAST(0 AS DECIMAL(38,6)) END) AS DOUBLE) AS total_payout_amount_usd,
  count(DISTINCT CASE WHEN done THEN payment_reference END) AS total_payouts,
  count(DISTINCT payment_reference) AS total_payout_attempts,
  avg(CASE WHEN done THEN abs(date_diff('day', CAST(first_ts AS DATE), CAST(transaction_ts AS DATE))) END) AS avg_payout_days,
  CAST(min(CASE WHEN done THEN rnk END) AS INTEGER) AS min_payout_steps_to_first_payout,
  CAST(max(CASE WHEN done THEN rnk END) AS INTEGER) AS max_payout_steps_to_last_payout,
  CAST(abs(date_diff('day', CAST(min(transaction_ts) AS DATE), CAST(max(transaction_ts) AS DATE))) AS INTEGER) AS time_to_latest_payout,
  min(transaction_ts) AS first_transaction_ts,
  max(transaction_ts) AS last_transaction_ts,
  min(CASE WHEN done THEN transaction_ts END) AS first_payout_ts,
  max(CASE WHEN done THEN transaction_ts END) AS last_payout_ts
FROM (
  SELECT *, coalesce(upper(payout_status) LIKE '%COMPLETED%', false) AS done,
    min(transaction_ts) OVER (PARTITION BY claim_reference) AS first_ts,
    rank() OVER (PARTITION BY claim_reference ORDER BY transaction_ts ASC NULLS FIRST) AS rnk
  FROM fact_claim_payout) b
GROUP BY claim_reference
