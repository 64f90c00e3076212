SELECT p.ClaimReference AS claim_reference, PaymentReference AS payment_reference, PayoutStatus AS payout_status,
  TransactionDate AS transaction_ts, PayoutAmount AS payout_amount_usd, c.ClaimId AS claim_id, state.category AS status_category,
  state.label AS status_label, TransitionDate AS status_since
FROM raw_claim_payouts p LEFT JOIN (SELECT DISTINCT ClaimReference, ClaimId FROM raw_claims) c USING (ClaimReference)
ASOF LEFT JOIN (
  SELECT ClaimId, TransitionDate, arg_max({'category': CurrentStatusCategory, 'label': CurrentStatusLabel},
    {'a': coalesce('1' || CurrentStatusCategory, '0'), 'b': coalesce('1' || CurrentStatusLabel, '0')}) AS state
  FROM raw_claim_logs WHERE TransitionDate IS NOT NULL GROUP BY ALL) s
ON c.ClaimId = s.ClaimId AND p.TransactionDate >= s.TransitionDate
