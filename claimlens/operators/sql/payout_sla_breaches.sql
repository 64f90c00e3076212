-- First payment within 14 days of settlement, per vertical and settlement month; a claim counts once in a vertical.
WITH claims AS (
  SELECT claim_id, insurance_vertical, min(fin_first_payout_ts)::DATE AS paid_on
  FROM int_claim_master GROUP BY ALL
), lags AS (
  SELECT insurance_vertical, reached_settled_flag_first_ts::DATE AS settled_on,
    paid_on - reached_settled_flag_first_ts::DATE AS lag
  FROM claims JOIN agg_logs USING (claim_id) WHERE reached_settled_flag_first_ts IS NOT NULL
)
SELECT date_trunc('month', settled_on)::DATE AS settled_month, insurance_vertical, count(*) AS settled_claims,
  count(*) FILTER (lag <= 14) AS paid_on_time, count(*) FILTER (lag > 14) AS paid_late,
  count(*) FILTER (lag IS NULL) AS unpaid,
  round((100.0::DOUBLE * avg(ifnull((lag <= 14)::INTEGER, 0)))::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS on_time_rate_pct
FROM lags GROUP BY ALL
