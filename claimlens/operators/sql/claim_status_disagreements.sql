-- Claim-system status against the workflow, over the corrected master.
SELECT claim_id, claim_status, ops_latest_status_category,
  CASE WHEN lower(trim(claim_status)) = 'closed' THEN 'closed_but_active' ELSE 'open_but_ended' END AS disagreement
FROM (SELECT DISTINCT claim_id, claim_status, ops_latest_status_category, ops_is_terminal_status
      FROM int_claim_master WHERE ops_latest_status_category IS NOT NULL) m
WHERE (lower(trim(claim_status)) = 'closed' AND ops_is_terminal_status = 0)
   OR (lower(trim(claim_status)) = 'open' AND ops_is_terminal_status = 1)
