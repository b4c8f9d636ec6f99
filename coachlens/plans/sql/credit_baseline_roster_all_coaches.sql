SELECT c.id, c.name, c.primary_coach_c, k.full_name AS primary_coach,
       c.credit_score_baseline_meeting_date_c AS baseline_date, c.credit_baseline_amount_c AS baseline_amount,
       c.credit_active_meeting_amount_c AS active_amount, c.credit_score_change_c AS score_change,
       c.credit_score_baseline_meeting_date_c IS NOT NULL AS baselined
FROM crm_customers c JOIN coaches k ON c.primary_coach_c = k.coach_id
WHERE c.fake_customer_c = false
