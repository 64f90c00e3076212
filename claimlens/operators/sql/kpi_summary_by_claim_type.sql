-- Headline KPIs per vertical and claim type.
SELECT insurance_vertical, claim_type_category,
@SUMMARY_METRICS@
FROM int_claim_master
GROUP BY insurance_vertical, claim_type_category
