-- The distinct rows of the corrected claim master.
SELECT DISTINCT * FROM int_claim_master
