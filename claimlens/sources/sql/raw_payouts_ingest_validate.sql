-- Payout rows with the first failed rule; copies of a passing row after the first are duplicates.
SELECT ClaimReference AS claim_reference, PaymentReference AS payment_reference,
  timezone('UTC', TransactionDate) AS transaction_ts, reason IS NULL AS is_valid, reason FROM (
  SELECT ClaimReference, PaymentReference, TransactionDate,
    CASE WHEN coalesce(NOT regexp_full_match(ClaimReference, '[0-9a-f]{64}'), true) THEN 'bad_reference'
         WHEN PaymentReference IS NULL THEN 'missing_payment_reference'
         WHEN TransactionDate IS NULL THEN 'missing_time'
         WHEN PayoutAmount IS NULL THEN 'missing_amount'
         WHEN row_number() OVER (PARTITION BY ClaimReference, QuoteId, TransactionDate, PaymentReference,
           PayoutStatus, PayoutAmount, IngestedAt) > 1 THEN 'duplicate_row'
    END AS reason
  FROM raw_claim_payouts) r
