-- Transitions that landed after a later transition of the same claim had landed.
SELECT ClaimId AS claim_id, timezone('UTC', TransitionDate) AS transition_ts, timezone('UTC', IngestedAt) AS ingested_at,
  CurrentStatusCategory AS status_category,
  (epoch_us(IngestedAt) - epoch_us(TransitionDate)) / 3600000000.0 AS delay_hours
FROM raw_claim_logs r
WHERE ClaimId IS NOT NULL AND TransitionDate IS NOT NULL AND EXISTS (
  SELECT 1 FROM raw_claim_logs s WHERE s.ClaimId = r.ClaimId AND s.TransitionDate > r.TransitionDate
    AND s.IngestedAt < r.IngestedAt)
