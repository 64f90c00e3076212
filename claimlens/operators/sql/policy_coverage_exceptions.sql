-- Distinct claim facts outside the policy period, with which date fails.
SELECT claim_id, insurance_vertical, reported_date, loss_date, policy_start_date, policy_end_date,
  CASE WHEN NOT report_date_within_policy AND NOT loss_date_within_policy THEN 'both'
       WHEN NOT report_date_within_policy THEN 'report' ELSE 'loss' END AS exception
FROM (SELECT DISTINCT * FROM fact_claim) f
WHERE NOT report_date_within_policy OR NOT loss_date_within_policy
