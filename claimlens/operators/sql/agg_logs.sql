-- What the status log says about each claim. Steps are marked first, then summed up.
WITH marked AS (
  SELECT claim_id, transition_ts AS moment,
    floor(epoch(transition_ts)) - floor(epoch(prev_transition_ts)) AS waited,
    contains(lower(status_label), 'approve') IS TRUE AS approval,
    contains(lower(status_category), 'settled') IS TRUE AS settlement,
    (contains(lower(status_category), 'payment complete') OR contains(lower(status_label), 'paid')) IS TRUE AS payment,
    (lower(status_category) = 'action required') IS TRUE AS action,
    regexp_matches(lower(status_label), 'document|missing') IS TRUE AS paperwork
  FROM fact_claim_status
), summed AS (
  SELECT claim_id, min(moment) AS opened, max(moment) AS latest,
    bool_or(approval) AS approved, min(moment) FILTER (approval) AS approved_at,
    bool_or(settlement) AS settled, min(moment) FILTER (settlement) AS settled_at,
    bool_or(payment) AS paid, min(moment) FILTER (payment) AS paid_at,
    CAST(sum(waited) AS DOUBLE) / nullif(CAST(count(waited) AS DOUBLE) * CAST(86400 AS DOUBLE), 0) AS pace,
    count(*) AS steps, count(*) FILTER (action) AS actions, count(*) FILTER (paperwork) AS papers
  FROM marked GROUP BY ALL
)
SELECT claim_id, opened AS first_transition_ts, latest AS last_transition_ts,
  approved::INTEGER AS reached_approved_flag, approved_at AS reached_approve_flag_first_ts,
  settled::INTEGER AS reached_settled_flag, settled_at AS reached_settled_flag_first_ts,
  paid::INTEGER AS reached_payment_complete_flag, paid_at AS reached_payment_complete_flag_first_ts,
  round(pace::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_days_between_steps,
  steps::INTEGER AS total_steps_count, actions AS cnt_action_required_status, papers AS cnt_doc_missing_status
FROM summed
