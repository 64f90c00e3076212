-- Every claim at every Sunday's end.
WITH weeks AS (
  SELECT w::DATE AS week_end, timezone('UTC', w + INTERVAL 1 DAY) AS cut FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-30', INTERVAL 7 DAY) t(w)
), standing AS (
  SELECT week_end, cut, ClaimId, max(TransitionDate) AS latest,
    arg_max(ended, TransitionDate) AS ended
  FROM weeks JOIN (
    SELECT ClaimId, TransitionDate, bool_or(coalesce(lower(CurrentStatusCategory) IN ('closed', 'declined', 'settled', 'withdrawn', 'invalid', 'duplicate complaint'), false)) AS ended
    FROM raw_claim_logs WHERE ClaimId IS NOT NULL AND TransitionDate IS NOT NULL GROUP BY ALL) ON TransitionDate < cut
  GROUP BY ALL
), given AS (
  SELECT week_end, a.ClaimId, TeamName, HandlerId FROM weeks JOIN raw_claim_assignments a ON AssignedAt < cut
  QUALIFY row_number() OVER (PARTITION BY week_end, a.ClaimId ORDER BY AssignedAt DESC, TeamName DESC NULLS LAST, HandlerId DESC NULLS LAST) = 1
)
SELECT week_end, lower(regexp_replace(TeamName, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS team_name, count(*) AS open_claims,
  count(*) FILTER (HandlerId IS NULL) AS waiting_claims, count(*) FILTER (week_end - timezone('UTC', latest)::DATE > 14) AS idle_claims,
  count(DISTINCT HandlerId) AS handlers
FROM standing LEFT JOIN given USING (week_end, ClaimId) WHERE NOT ended GROUP BY ALL
