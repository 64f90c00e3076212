-- Headline KPIs per vertical.
SELECT 'Summary' AS report_type, insurance_vertical,
@SUMMARY_METRICS@
FROM int_claim_master
GROUP BY insurance_vertical
