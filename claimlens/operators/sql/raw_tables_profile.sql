-- Row, NULL and distinct counts of every column of the three landing tables.
SELECT 'raw_claim_logs' AS table_name, 'ClaimId' AS column_name, count(*) AS rows, count(*) - count(ClaimId) AS null_count, count(DISTINCT ClaimId) AS distinct_count FROM raw_claim_logs
UNION ALL
SELECT 'raw_claim_logs' AS table_name, 'ClaimReference' AS column_name, count(*) AS rows, count(*) - count(ClaimReference) AS null_count, count(DISTINCT ClaimReference) AS distinct_count FROM raw_claim_logs
UNION ALL
SELECT 'raw_claim_logs' AS table_name, 'TransitionDate' AS column_name, count(*) AS rows, count(*) - count(TransitionDate) AS null_count, count(DISTINCT TransitionDate) AS distinct_count FROM raw_claim_logs
UNION ALL
SELECT 'raw_claim_logs' AS table_name, 'TransitionType' AS column_name, count(*) AS rows, count(*) - count(TransitionType) AS null_count, count(DISTINCT TransitionType) AS distinct_count FROM raw_claim_logs
UNION ALL
SELECT 'raw_claim_logs' AS table_name, 'CurrentStatusCategory' AS column_name, count(*) AS rows, count(*) - count(CurrentStatusCategory) AS null_count, count(DISTINCT CurrentStatusCategory) AS distinct_count FROM raw_claim_logs
UNION ALL
SELECT 'raw_claim_logs' AS table_name, 'CurrentStatusLabel' AS column_name, count(*) AS rows, count(*) - count(CurrentStatusLabel) AS null_count, count(DISTINCT CurrentStatusLabel) AS distinct_count FROM raw_claim_logs
UNION ALL
SELECT 'raw_claim_logs' AS table_name, 'IngestedAt' AS column_name, count(*) AS rows, count(*) - count(IngestedAt) AS null_count, count(DISTINCT IngestedAt) AS distinct_count FROM raw_claim_logs
UNION ALL
SELECT 'raw_claim_payouts' AS table_name, 'ClaimReference' AS column_name, count(*) AS rows, count(*) - count(ClaimReference) AS null_count, count(DISTINCT ClaimReference) AS distinct_count FROM raw_claim_payouts
UNION ALL
SELECT 'raw_claim_payouts' AS table_name, 'QuoteId' AS column_name, count(*) AS rows, count(*) - count(QuoteId) AS null_count, count(DISTINCT QuoteId) AS distinct_count FROM raw_claim_payouts
UNION ALL
SELECT 'raw_claim_payouts' AS table_name, 'TransactionDate' AS column_name, count(*) AS rows, count(*) - count(TransactionDate) AS null_count, count(DISTINCT TransactionDate) AS distinct_count FROM raw_claim_payouts
UNION ALL
SELECT 'raw_claim_payouts' AS table_name, 'PaymentReference' AS column_name, count(*) AS rows, count(*) - count(PaymentReference) AS null_count, count(DISTINCT PaymentReference) AS distinct_count FROM raw_claim_payouts
UNION ALL
SELECT 'raw_claim_payouts' AS table_name, 'PayoutStatus' AS column_name, count(*) AS rows, count(*) - count(PayoutStatus) AS null_count, count(DISTINCT PayoutStatus) AS distinct_count FROM raw_claim_payouts
UNION ALL
SELECT 'raw_claim_payouts' AS table_name, 'PayoutAmount' AS column_name, count(*) AS rows, count(*) - count(PayoutAmount) AS null_count, count(DISTINCT PayoutAmount) AS distinct_count FROM raw_claim_payouts
UNION ALL
SELECT 'raw_claim_payouts' AS table_name, 'IngestedAt' AS column_name, count(*) AS rows, count(*) - count(IngestedAt) AS null_count, count(DISTINCT IngestedAt) AS distinct_count FROM raw_claim_payouts
UNION ALL
SELECT 'raw_claims' AS table_name, 'ClaimId' AS column_name, count(*) AS rows, count(*) - count(ClaimId) AS null_count, count(DISTINCT ClaimId) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'ClaimReference' AS column_name, count(*) AS rows, count(*) - count(ClaimReference) AS null_count, count(DISTINCT ClaimReference) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'QuoteId' AS column_name, count(*) AS rows, count(*) - count(QuoteId) AS null_count, count(DISTINCT QuoteId) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'InsuranceVertical' AS column_name, count(*) AS rows, count(*) - count(InsuranceVertical) AS null_count, count(DISTINCT InsuranceVertical) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'ClaimStatus' AS column_name, count(*) AS rows, count(*) - count(ClaimStatus) AS null_count, count(DISTINCT ClaimStatus) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'ClaimTypeCategory' AS column_name, count(*) AS rows, count(*) - count(ClaimTypeCategory) AS null_count, count(DISTINCT ClaimTypeCategory) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'ReportedDate' AS column_name, count(*) AS rows, count(*) - count(ReportedDate) AS null_count, count(DISTINCT ReportedDate) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'LossDate' AS column_name, count(*) AS rows, count(*) - count(LossDate) AS null_count, count(DISTINCT LossDate) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'PolicyStartDate' AS column_name, count(*) AS rows, count(*) - count(PolicyStartDate) AS null_count, count(DISTINCT PolicyStartDate) AS distinct_count FROM raw_claims
UNION ALL
SELECT 'raw_claims' AS table_name, 'PolicyEndDate' AS column_name, count(*) AS rows, count(*) - count(PolicyEndDate) AS null_count, count(DISTINCT PolicyEndDate) AS distinct_count FROM raw_claims
