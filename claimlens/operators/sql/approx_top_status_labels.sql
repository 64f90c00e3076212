-- The 20 most frequent labels, ties by label.
SELECT CurrentStatusLabel AS status_label, count(*) AS approx_rows FROM raw_claim_logs
WHERE CurrentStatusLabel IS NOT NULL GROUP BY CurrentStatusLabel ORDER BY approx_rows DESC, status_label LIMIT 20
