-- Claims open at each Sunday cut-off and claims started that week, per vertical (brute force over weeks).
WITH r AS (SELECT ClaimId, timezone('UTC', TransitionDate) AS ts, CurrentStatusCategory AS cat
           FROM raw_claim_logs WHERE ClaimId IS NOT NULL AND TransitionDate IS NOT NULL),
weeks AS (SELECT CAST(w AS DATE) AS week_end FROM generate_series(DATE '2023-01-01', DATE '2024-06-30', INTERVAL 7 DAY) t(w)),
v AS (SELECT ClaimId, min(InsuranceVertical) AS insurance_vertical FROM raw_claims GROUP BY ClaimId),
seen AS (SELECT w.week_end, r.ClaimId, max(r.ts) AS latest
         FROM weeks w JOIN r ON CAST(r.ts AS DATE) <= w.week_end GROUP BY w.week_end, r.ClaimId),
open_at AS (SELECT s.week_end, s.ClaimId FROM seen s JOIN r ON r.ClaimId = s.ClaimId AND r.ts = s.latest
            GROUP BY s.week_end, s.ClaimId
            HAVING NOT bool_or(coalesce(lower(r.cat) IN ('closed', 'declined', 'settled', 'withdrawn', 'invalid', 'duplicate complaint'), false))),
starts AS (SELECT ClaimId, min(ts) AS first_ts FROM r GROUP BY ClaimId),
counts AS (
  SELECT o.week_end, v.insurance_vertical, count(*) AS open_claims, 0 AS new_claims
  FROM open_at o LEFT JOIN v ON v.ClaimId = o.ClaimId GROUP BY ALL
  UNION ALL
  SELECT w.week_end, v.insurance_vertical, 0, count(*)
  FROM weeks w JOIN starts s ON CAST(s.first_ts AS DATE) BETWEEN w.week_end - 6 AND w.week_end
  LEFT JOIN v ON v.ClaimId = s.ClaimId GROUP BY ALL)
SELECT week_end, insurance_vertical, CAST(sum(open_claims) AS BIGINT) AS open_claims, CAST(sum(new_claims) AS BIGINT) AS new_claims
FROM counts GROUP BY week_end, insurance_vertical
HAVING sum(open_claims) > 0 OR sum(new_claims) > 0
