WITH lft AS (
  SELECT subject_id, customer_name, coach_met_with, most_recent_meeting_date, autodeduction_date,
         saved_twice_date, credit_outcome_date, debt_outcome_date, goal_outcome_date, tax_outcome_date
  FROM outcome_sheet WHERE most_recent_meeting_date >= TIMESTAMP '2019-01-01 00:00:00'
),
rgt AS (SELECT subject_id, banking_outcome_date FROM cash_value_sheet WHERE date_taken >= TIMESTAMP '2019-01-01 00:00:00'),
merged AS (
SELECT coalesce(l.subject_id, r.subject_id) AS subject_id, l.customer_name, l.coach_met_with,
       l.most_recent_meeting_date, l.autodeduction_date, l.saved_twice_date, l.credit_outcome_date,
       l.debt_outcome_date, l.goal_outcome_date, l.tax_outcome_date, r.banking_outcome_date
FROM lft l FULL OUTER JOIN rgt r ON l.subject_id IS NOT DISTINCT FROM r.subject_id
),
flags AS (
SELECT subject_id, customer_name, coach_met_with, most_recent_meeting_date,
       (autodeduction_date IS NOT NULL OR saved_twice_date IS NOT NULL) AS asset_outcome,
       credit_outcome_date IS NOT NULL AS credit_outcome,
       debt_outcome_date IS NOT NULL AS debt_outcome,
       goal_outcome_date IS NOT NULL AS goal_outcome,
       tax_outcome_date IS NOT NULL AS tax_outcome,
       banking_outcome_date IS NOT NULL AS banking_outcome
FROM merged
)
SELECT coach_met_with, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(asset_outcome) AS BIGINT) AS asset_outcomes,
       CAST(count_if(credit_outcome) AS BIGINT) AS credit_outcomes,
       CAST(count_if(debt_outcome) AS BIGINT) AS debt_outcomes,
       CAST(count_if(goal_outcome) AS BIGINT) AS goal_outcomes,
       CAST(count_if(tax_outcome) AS BIGINT) AS tax_outcomes,
       CAST(count_if(banking_outcome) AS BIGINT) AS banking_outcomes
FROM flags GROUP BY coach_met_with
