-- Claims reopened after a terminal status, over corrected steps with a category.
WITH k AS (
  SELECT claim_id, transition_ts, status_category,
    row_number() OVER w AS n, count(*) OVER (PARTITION BY claim_id) AS rows,
    lag(status_category) OVER w AS prev_category, lag(transition_ts) OVER w AS prev_ts
  FROM fact_claim_status WHERE claim_id IS NOT NULL AND status_category IS NOT NULL
  WINDOW w AS (PARTITION BY claim_id ORDER BY transition_ts ASC NULLS FIRST, status_category ASC NULLS FIRST,
    status_label ASC NULLS FIRST, TransitionType ASC NULLS FIRST, claim_reference ASC NULLS FIRST)),
r AS (SELECT * FROM k WHERE n > 1
  AND lower(trim(prev_category)) IN ('closed', 'declined', 'settled', 'withdrawn', 'invalid', 'duplicate complaint')
  AND lower(trim(status_category)) NOT IN ('closed', 'declined', 'settled', 'withdrawn', 'invalid', 'duplicate complaint')),
v AS (SELECT ClaimId, min(InsuranceVertical) AS insurance_vertical FROM raw_claims WHERE ClaimId IS NOT NULL GROUP BY ClaimId)
SELECT r.claim_id, v.insurance_vertical, count(*) AS reopens,
  arg_min(r.transition_ts, r.n) AS first_reopen_ts,
  CAST(date_diff('day', CAST(arg_min(r.prev_ts, r.n) AS DATE), CAST(arg_min(r.transition_ts, r.n) AS DATE)) AS INTEGER) AS days_closed_before_reopen,
  (SELECT f.status_category FROM k f WHERE f.claim_id = r.claim_id AND f.n = f.rows) AS final_category
FROM r LEFT JOIN v ON v.ClaimId = r.claim_id
GROUP BY r.claim_id, v.insurance_vertical
