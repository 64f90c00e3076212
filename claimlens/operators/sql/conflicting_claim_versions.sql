-- Claim ids with differing raw versions and the differing columns.
WITH d AS (SELECT DISTINCT * FROM raw_claims)
SELECT ClaimId AS claim_id, count(*) AS versions,
  (SELECT count(*) FROM raw_claims r WHERE r.ClaimId = d.ClaimId) AS raw_rows,
  list_filter([
    CASE WHEN count(DISTINCT ClaimId) + max(CASE WHEN ClaimId IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ClaimId' END,
    CASE WHEN count(DISTINCT ClaimReference) + max(CASE WHEN ClaimReference IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ClaimReference' END,
    CASE WHEN count(DISTINCT QuoteId) + max(CASE WHEN QuoteId IS NULL THEN 1 ELSE 0 END) > 1 THEN 'QuoteId' END,
    CASE WHEN count(DISTINCT InsuranceVertical) + max(CASE WHEN InsuranceVertical IS NULL THEN 1 ELSE 0 END) > 1 THEN 'InsuranceVertical' END,
    CASE WHEN count(DISTINCT ClaimStatus) + max(CASE WHEN ClaimStatus IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ClaimStatus' END,
    CASE WHEN count(DISTINCT ClaimTypeCategory) + max(CASE WHEN ClaimTypeCategory IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ClaimTypeCategory' END,
    CASE WHEN count(DISTINCT ReportedDate) + max(CASE WHEN ReportedDate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ReportedDate' END,
    CASE WHEN count(DISTINCT LossDate) + max(CASE WHEN LossDate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'LossDate' END,
    CASE WHEN count(DISTINCT PolicyStartDate) + max(CASE WHEN PolicyStartDate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PolicyStartDate' END,
    CASE WHEN count(DISTINCT PolicyEndDate) + max(CASE WHEN PolicyEndDate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PolicyEndDate' END
  ], lambda x: x IS NOT NULL) AS differing_columns
FROM d GROUP BY ClaimId HAVING count(*) >= 2
