-- How long claims wait before each status. Claims are counted from one row per claim and group.
WITH groups AS (
  SELECT claim_id, insurance_vertical, ops_reached_settled_flag, count(*) AS copies FROM int_claim_master GROUP BY ALL
), waits AS (
  SELECT insurance_vertical, status_category, ops_reached_settled_flag, s.claim_id, days_in_step AS d, unnest(range(ifnull(copies, 1)))
  FROM fact_claim_status s LEFT JOIN groups g ON g.claim_id = s.claim_id
), claims AS (
  SELECT insurance_vertical, status_category, ops_reached_settled_flag, claim_id, list(d) AS days, max(d) AS longest
  FROM waits GROUP BY ALL
), pooled AS (
  SELECT insurance_vertical, status_category, ops_reached_settled_flag, flatten(list(days)) AS days,
    count(claim_id) AS claims_stuck, count(claim_id) FILTER (longest >= 7) AS claims_stuck_7plus_days
  FROM claims GROUP BY ALL
)
SELECT insurance_vertical, status_category, ops_reached_settled_flag,
  round(list_avg(days)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS avg_days_stuck,
  list_aggregate(days, 'quantile_disc', 0.9)::INTEGER AS p90_days_stuck, claims_stuck, claims_stuck_7plus_days
FROM pooled ORDER BY avg_days_stuck DESC NULLS LAST
