-- Every status interval against every assignment interval of its claim, what no assignment covers being the rest.
WITH steps AS (
  SELECT ClaimId, TransitionDate AS start, lead(TransitionDate) OVER (PARTITION BY ClaimId ORDER BY TransitionDate, CurrentStatusCategory NULLS FIRST) AS stop,
    CurrentStatusCategory AS status_category
  FROM (SELECT DISTINCT ClaimId, TransitionDate, CurrentStatusCategory FROM raw_claim_logs
        WHERE ClaimId IS NOT NULL AND TransitionDate < TIMESTAMPTZ '2024-07-01 00:00+00')
), held AS (
  SELECT ClaimId, AssignedAt AS start, lead(AssignedAt) OVER (PARTITION BY ClaimId ORDER BY AssignedAt) AS stop, TeamName, HandlerId
  FROM (SELECT * FROM raw_claim_assignments WHERE AssignedAt < TIMESTAMPTZ '2024-07-01 00:00+00'
        QUALIFY row_number() OVER (PARTITION BY ClaimId, AssignedAt ORDER BY TeamName DESC NULLS LAST, HandlerId DESC NULLS LAST) = 1)
), active AS (
  SELECT *, epoch_us(coalesce(stop, TIMESTAMPTZ '2024-07-01 00:00+00')) AS b, epoch_us(start) AS a FROM steps
  WHERE coalesce(lower(status_category) NOT IN ('closed', 'declined', 'settled', 'withdrawn', 'invalid', 'duplicate complaint'), true)
), shared AS (
  SELECT s.ClaimId, s.status_category, h.TeamName, h.HandlerId, s.a, s.b,
    least(s.b, epoch_us(coalesce(h.stop, TIMESTAMPTZ '2024-07-01 00:00+00'))) - greatest(s.a, epoch_us(h.start)) AS us
  FROM active s JOIN held h USING (ClaimId)
), pieces AS (
  SELECT ClaimId, status_category, lower(regexp_replace(TeamName, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS team_name, us, HandlerId IS NULL AS queued FROM shared WHERE us > 0
  UNION ALL
  SELECT s.ClaimId, s.status_category, NULL, s.b - s.a - coalesce((SELECT sum(us) FROM shared h WHERE us > 0 AND h.ClaimId = s.ClaimId AND h.a = s.a AND h.b = s.b
    AND h.status_category IS NOT DISTINCT FROM s.status_category), 0), false FROM active s
)
SELECT team_name, status_category, count(DISTINCT ClaimId) AS claims, (sum(us) / 3.6e9)::DOUBLE AS held_hours,
  (coalesce(sum(us) FILTER (queued), 0) / 3.6e9)::DOUBLE AS queued_hours
FROM pieces WHERE us > 0 GROUP BY ALL
