SELECT id, name, primary_coach_c,
       credit_baseline_amount_c AS baseline_amount, credit_active_meeting_amount_c AS active_amount,
       credit_score_change_c AS stored_change,
       credit_active_meeting_amount_c - credit_baseline_amount_c AS computed_change,
       credit_score_change_c - (credit_active_meeting_amount_c - credit_baseline_amount_c) AS difference
FROM crm_customers
WHERE credit_score_change_c IS NOT NULL
  AND credit_active_meeting_amount_c IS NOT NULL AND credit_baseline_amount_c IS NOT NULL
  AND credit_score_change_c <> credit_active_meeting_amount_c - credit_baseline_amount_c
