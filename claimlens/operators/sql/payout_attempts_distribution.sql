-- Claims by payout attempts per vertical.
SELECT f.insurance_vertical, CAST(coalesce(a.total_payout_attempts, 0) AS BIGINT) AS attempts, count(*) AS claims,
  CAST(100.0 AS DOUBLE) * avg(coalesce(a.has_completed_payout_flag, 0)) AS completed_rate_pct
FROM fact_claim f LEFT JOIN agg_payout a ON f.claim_reference = a.claim_reference
GROUP BY f.insurance_vertical, coalesce(a.total_payout_attempts, 0)
