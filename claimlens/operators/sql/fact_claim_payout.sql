-- Payout facts numbered by time within each claim reference.
SELECT claim_reference, quote_id, transaction_ts, payment_reference, payout_status, payout_amount_usd,
  CAST(row_number() OVER (PARTITION BY claim_reference ORDER BY transaction_ts ASC NULLS FIRST,
    payment_reference ASC NULLS FIRST, payout_status ASC NULLS FIRST,
    payout_amount_usd ASC NULLS FIRST, quote_id ASC NULLS FIRST) AS INTEGER) AS payment_sequence
FROM (
  SELECT ClaimReference AS claim_reference, QuoteId AS quote_id,
    timezone('UTC', TransactionDate) AS transaction_ts, PaymentReference AS payment_reference,
    PayoutStatus AS payout_status, CAST(PayoutAmount AS DOUBLE) AS payout_amount_usd
  FROM raw_claim_payouts) b
