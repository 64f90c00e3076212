-- Lag from first settlement to last payout per vertical, over the corrected master.
SELECT insurance_vertical, count(*) AS claims, avg(biz_time_to_latest_payout_from_settled) AS avg_lag_days,
  CAST(list_sort(list(biz_time_to_latest_payout_from_settled))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS INTEGER) AS median_lag_days,
  count(CASE WHEN biz_time_to_latest_payout_from_settled < 0 THEN 1 END) AS paid_before_settlement
FROM int_claim_master WHERE biz_time_to_latest_payout_from_settled IS NOT NULL GROUP BY insurance_vertical
