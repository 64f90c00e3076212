-- Each source is brought under its prefix first; what a claim lacks then counts as 0, except for times.
WITH current_step AS (
  SELECT claim_id, status_category AS ops_latest_status_category, status_label AS ops_latest_status_label,
    days_in_step AS ops_days_in_latest_step
  FROM fact_claim_status WHERE is_current_step
), log AS (
  SELECT claim_id, reached_settled_flag_first_ts AS settled,
    COLUMNS('^(first_transition|last_transition|avg_days|total_steps|reached_settled_flag$|reached_payment_complete_flag$|cnt_).*') AS 'ops_\0'
  FROM agg_logs
), money AS (
  SELECT claim_reference, COLUMNS('^(has|total_payout_amount|total_payouts|avg|min|max|time|first_payout|last_payout).*') AS 'fin_\0'
  FROM agg_payout
)
SELECT COLUMNS('^(claim_|quote_|insurance_|reported_date$|loss_date$|policy_.*_date$)'), COLUMNS('^ops_(latest|days)'),
  CASE WHEN regexp_full_match(lower(ops_latest_status_category), 'settled|closed|declined|withdrawn|invalid|duplicate complaint')
    THEN 1 ELSE 0 END AS ops_is_terminal_status,
  COLUMNS('^ops_(first|last|avg|total)_.*'),
  abs(date_diff('day', ops_first_transition_ts::DATE, ops_last_transition_ts::DATE))::INTEGER AS ops_time_to_latest_status,
  coalesce(COLUMNS('^ops_(reached|cnt)'), 0), coalesce(COLUMNS('^fin_(has|total|avg|min|max|time)'), 0), COLUMNS('^fin_(first|last)'),
  (@SIGN@ date_diff('day', fin_last_payout_ts::DATE, settled::DATE))::INTEGER AS biz_time_to_latest_payout_from_settled,
  (@SIGN@ date_diff('day', fin_last_payout_ts::DATE, ops_first_transition_ts::DATE))::INTEGER AS biz_time_to_latest_payout_from_claim_start
FROM fact_claim LEFT JOIN current_step USING (claim_id) LEFT JOIN log USING (claim_id) LEFT JOIN money USING (claim_reference)
