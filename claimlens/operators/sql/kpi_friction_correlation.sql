-- Pearson correlations per vertical; NULL for fewer than two pairs or a constant side.
SELECT insurance_vertical,
  CASE WHEN regr_sxx(fin_total_payout_amount_usd, ops_cnt_doc_missing_status) * regr_syy(fin_total_payout_amount_usd, ops_cnt_doc_missing_status) > 0
       THEN regr_sxy(fin_total_payout_amount_usd, ops_cnt_doc_missing_status) / sqrt(regr_sxx(fin_total_payout_amount_usd, ops_cnt_doc_missing_status) * regr_syy(fin_total_payout_amount_usd, ops_cnt_doc_missing_status)) END AS doc_friction_payout_corr,
  CASE WHEN regr_sxx(ops_days_in_latest_step, ops_cnt_action_required_status) * regr_syy(ops_days_in_latest_step, ops_cnt_action_required_status) > 0
       THEN regr_sxy(ops_days_in_latest_step, ops_cnt_action_required_status) / sqrt(regr_sxx(ops_days_in_latest_step, ops_cnt_action_required_status) * regr_syy(ops_days_in_latest_step, ops_cnt_action_required_status)) END AS action_friction_delay_corr,
  CASE WHEN regr_sxx(ops_time_to_latest_status, ops_total_steps_count) * regr_syy(ops_time_to_latest_status, ops_total_steps_count) > 0
       THEN regr_sxy(ops_time_to_latest_status, ops_total_steps_count) / sqrt(regr_sxx(ops_time_to_latest_status, ops_total_steps_count) * regr_syy(ops_time_to_latest_status, ops_total_steps_count)) END AS steps_resolution_corr,
  avg(fin_total_payout_amount_usd) AS avg_payout_usd,
  avg(ops_cnt_doc_missing_status) AS avg_doc_requests
FROM int_claim_master
GROUP BY insurance_vertical
