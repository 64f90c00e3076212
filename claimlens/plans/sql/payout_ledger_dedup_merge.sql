-- Distinct payout rows with first landing time and copies.
SELECT ClaimReference AS claim_reference, QuoteId AS quote_id, timezone('UTC', TransactionDate) AS transaction_ts,
  PaymentReference AS payment_reference, PayoutStatus AS payout_status, PayoutAmount AS payout_amount_usd,
  timezone('UTC', min(IngestedAt)) AS first_ingested_at, count(*) AS copies
FROM raw_claim_payouts GROUP BY ALL
