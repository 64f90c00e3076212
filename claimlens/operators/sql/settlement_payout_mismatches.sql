-- Claims settled without a completed payout, or paid without settling.
SELECT claim_id, claim_reference,
  CASE WHEN ops_reached_settled_flag = 1 THEN 'settled_unpaid' ELSE 'paid_unsettled' END AS mismatch
FROM (SELECT DISTINCT claim_id, claim_reference, ops_reached_settled_flag, fin_has_completed_payout_flag FROM int_claim_master) m
WHERE (ops_reached_settled_flag = 1) <> (fin_has_completed_payout_flag = 1)
