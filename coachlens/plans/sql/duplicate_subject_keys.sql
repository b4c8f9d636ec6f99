WITH distinct_rows AS (
  SELECT subject_id, customer_name, coach_met_with, most_recent_meeting_date, attributed_staff_name,
         enrollment_date, debt_baseline_amount, debt_active_amount, assigned_staff, participant_id,
         total_meetings, max_time_with_coach, autodeduction_date, saved_twice_date, credit_outcome_date,
         debt_outcome_date, goal_outcome_date, tax_outcome_date, count(*) AS copies
  FROM outcome_sheet WHERE subject_id IS NOT NULL
  GROUP BY ALL
)
SELECT subject_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM distinct_rows GROUP BY subject_id HAVING sum(copies) >= 2
