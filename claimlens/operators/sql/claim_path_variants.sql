-- Distinct ordered status paths of claims, over corrected steps.
WITH paths AS (
  SELECT claim_id, list(status_category ORDER BY step_sequence) AS path,
    date_diff('day', CAST(min(transition_ts) AS DATE), CAST(max(transition_ts) AS DATE)) AS d
  FROM fact_claim_status WHERE claim_id IS NOT NULL GROUP BY claim_id)
SELECT path, count(*) AS claims, 100.0 * count(*) / (SELECT count(*) FROM paths) AS share_pct,
  avg(d) AS avg_resolution_days
FROM paths GROUP BY path
