-- Every (category, label) pair with its use.
SELECT CurrentStatusCategory AS status_category, CurrentStatusLabel AS status_label, count(*) AS rows,
  count(DISTINCT ClaimId) AS claims, timezone('UTC', min(TransitionDate)) AS first_seen,
  timezone('UTC', max(TransitionDate)) AS last_seen, CAST(length(CurrentStatusLabel) AS INTEGER) AS label_chars
FROM raw_claim_logs GROUP BY CurrentStatusCategory, CurrentStatusLabel
