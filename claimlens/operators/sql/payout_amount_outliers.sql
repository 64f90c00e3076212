-- Paid claims with a robust z-score above 3.5 within vertical and claim type.
WITH p AS (SELECT claim_id, claim_reference, insurance_vertical, claim_type_category, fin_total_payout_amount_usd AS amount_usd
           FROM int_claim_master WHERE fin_has_completed_payout_flag = 1 AND fin_total_payout_amount_usd IS NOT NULL),
m AS (SELECT insurance_vertical, claim_type_category, median(amount_usd) AS med FROM p GROUP BY ALL),
d AS (SELECT p.*, m.med, abs(p.amount_usd - m.med) AS ad FROM p JOIN m
        ON p.insurance_vertical IS NOT DISTINCT FROM m.insurance_vertical AND p.claim_type_category IS NOT DISTINCT FROM m.claim_type_category),
s AS (SELECT insurance_vertical, claim_type_category, median(ad) AS mad FROM d GROUP BY ALL)
SELECT d.claim_id, d.claim_reference, d.insurance_vertical, d.claim_type_category, d.amount_usd,
  (d.amount_usd - d.med) / (1.4826 * s.mad) AS robust_z
FROM d JOIN s ON d.insurance_vertical IS NOT DISTINCT FROM s.insurance_vertical AND d.claim_type_category IS NOT DISTINCT FROM s.claim_type_category
WHERE s.mad > 0 AND abs((d.amount_usd - d.med) / (1.4826 * s.mad)) > 3.5
