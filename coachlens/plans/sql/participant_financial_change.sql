WITH incomes AS (
  SELECT participant_id, meeting_date, coalesce(w, 0) + coalesce(n, 0) AS income
  FROM (SELECT participant_id, meeting_date, CASE WHEN NOT isnan(monthly_wages) THEN monthly_wages END AS w,
               CASE WHEN NOT isnan(monthly_nonearned_income) THEN monthly_nonearned_income END AS n
        FROM touchpoints WHERE meeting_date < TIMESTAMP '2019-06-22')
  WHERE w IS NOT NULL OR n IS NOT NULL
),
firsts AS (
  SELECT participant_id, income AS first_income FROM incomes
  QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY meeting_date, income DESC) = 1
),
lasts AS (
  SELECT participant_id, income AS last_income FROM incomes
  QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY meeting_date DESC, income DESC) = 1
),
debts AS (
  SELECT participant_id, debt_active_amount - debt_baseline_amount AS debt_change FROM outcome_sheet
  WHERE debt_active_amount IS NOT NULL AND debt_baseline_amount IS NOT NULL
    AND NOT isnan(debt_active_amount) AND NOT isnan(debt_baseline_amount)
  QUALIFY row_number() OVER (PARTITION BY participant_id
                             ORDER BY most_recent_meeting_date DESC NULLS LAST, debt_change DESC) = 1
),
people AS (SELECT participant_id FROM touchpoints UNION SELECT participant_id FROM outcome_sheet)
SELECT p.participant_id, first_income, last_income, last_income - first_income AS income_change, debt_change,
       p.participant_id IN (
         SELECT o.participant_id FROM outcome_sheet o JOIN cash_value_sheet v ON o.subject_id = v.subject_id
         WHERE v.banking_outcome_date IS NOT NULL AND o.participant_id IS NOT NULL) AS banking_outcome
FROM people p LEFT JOIN firsts USING (participant_id) LEFT JOIN lasts USING (participant_id)
LEFT JOIN debts USING (participant_id)
WHERE p.participant_id IS NOT NULL
