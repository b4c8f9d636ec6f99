SELECT c.id, c.primary_coach_c, c.name, k.full_name AS primary_coach,
       c.credit_outcome_c AS credit_outcome, c.credit_outcome_meeting_number_c AS credit_outcome_meeting_number,
       c.credit_outcome_meeting_date_c AS credit_outcome_meeting_date,
       c.credit_score_baseline_meeting_c AS baseline_meeting_number,
       c.credit_active_meeting_amount_c AS active_amount, c.total_meetings_c AS total_meetings
FROM crm_customers c JOIN coaches k ON c.primary_coach_c = k.coach_id
WHERE c.fake_customer_c = false AND c.credit_outcome_c = true
