-- Moves between consecutive statuses, over corrected steps.
SELECT p.status_category AS from_category, s.status_category AS to_category, count(*) AS transitions,
  count(DISTINCT s.claim_id) AS claims,
  avg(date_diff('day', CAST(p.transition_ts AS DATE), CAST(s.transition_ts AS DATE))) AS avg_days
FROM fact_claim_status s JOIN fact_claim_status p ON s.claim_id = p.claim_id AND s.step_sequence = p.step_sequence + 1
GROUP BY p.status_category, s.status_category
