WITH lft AS (
  SELECT subject_id, customer_name, coach_met_with, most_recent_meeting_date, autodeduction_date,
         saved_twice_date, credit_outcome_date, debt_outcome_date, goal_outcome_date, tax_outcome_date
  FROM outcome_sheet WHERE most_recent_meeting_date >= TIMESTAMP '2019-01-01 00:00:00'
),
rgt AS (SELECT subject_id, banking_outcome_date FROM cash_value_sheet WHERE date_taken >= TIMESTAMP '2019-01-01 00:00:00')
SELECT * FROM rgt
