WITH lft AS (
  SELECT subject_id, customer_name, coach_met_with, most_recent_meeting_date, autodeduction_date,
         saved_twice_date, credit_outcome_date, debt_outcome_date, goal_outcome_date, tax_outcome_date
  FROM outcome_sheet WHERE most_recent_meeting_date >= TIMESTAMP '2019-01-01 00:00:00'
),
rgt AS (SELECT subject_id, banking_outcome_date FROM cash_value_sheet WHERE date_taken >= TIMESTAMP '2019-01-01 00:00:00')
SELECT coalesce(l.subject_id, r.subject_id) AS subject_id, l.customer_name, l.coach_met_with,
       l.most_recent_meeting_date, l.autodeduction_date, l.saved_twice_date, l.credit_outcome_date,
       l.debt_outcome_date, l.goal_outcome_date, l.tax_outcome_date, r.banking_outcome_date
FROM lft l FULL OUTER JOIN rgt r ON l.subject_id IS NOT DISTINCT FROM r.subject_id
