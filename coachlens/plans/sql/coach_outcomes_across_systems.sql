WITH staff AS (SELECT DISTINCT full_name AS coach FROM coaches WHERE active),
reached AS (
  SELECT meeting_c, sum(goal_outcomes_c) AS total FROM goals
  WHERE meeting_c IS NOT NULL AND NOT isnan(goal_outcomes_c) GROUP BY meeting_c
),
clean AS (
  SELECT k.full_name AS coach, m.*, g.total
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  JOIN coaches k ON m.coach_met_with_c = k.coach_id AND k.active
  LEFT JOIN reached g ON g.meeting_c = m.id
  WHERE m.date_time_c >= TIMESTAMP '2019-01-01' AND m.date_time_c < TIMESTAMP '2019-06-22'
    AND ((m.status_c = 'Attended' AND m.type_c = 'In-person')
     OR m.type_c IN ('Phone Call', 'Taxes', 'Inquiry', 'Workshop')
     OR (m.type_c = 'Light-touch' AND c.fake_customer_c = false))
),
crm AS (
  SELECT coach, 'debt' AS outcome, customer_c FROM clean WHERE debt_outcomes_c >= 1 AND NOT isnan(debt_outcomes_c)
  UNION SELECT coach, 'credit', customer_c FROM clean WHERE credit_outcome_c
  UNION SELECT coach, 'banking', customer_c FROM clean WHERE banking_outcome_c
  UNION SELECT coach, 'assets', customer_c FROM clean WHERE assets_outcome_c
  UNION SELECT coach, 'taxes', customer_c FROM clean WHERE taxes_outcomes_c >= 1 AND NOT isnan(taxes_outcomes_c)
  UNION SELECT coach, 'goals', customer_c FROM clean WHERE total >= 1
),
dates AS (
  SELECT coach_met_with, subject_id, 'debt' AS outcome, debt_outcome_date AS at FROM outcome_sheet
  UNION SELECT coach_met_with, subject_id, 'credit', credit_outcome_date FROM outcome_sheet
  UNION SELECT coach_met_with, subject_id, 'assets', autodeduction_date FROM outcome_sheet
  UNION SELECT coach_met_with, subject_id, 'assets', saved_twice_date FROM outcome_sheet
  UNION SELECT coach_met_with, subject_id, 'taxes', tax_outcome_date FROM outcome_sheet
  UNION SELECT coach_met_with, subject_id, 'goals', goal_outcome_date FROM outcome_sheet
  UNION SELECT o.coach_met_with, o.subject_id, 'banking', v.banking_outcome_date
  FROM outcome_sheet o JOIN cash_value_sheet v ON o.subject_id = v.subject_id
),
export AS (
  SELECT DISTINCT k.full_name AS coach, d.outcome, d.subject_id
  FROM dates d JOIN coaches k ON k.active AND k.export_name = d.coach_met_with
  WHERE d.subject_id IS NOT NULL AND d.at >= TIMESTAMP '2019-01-01' AND d.at < TIMESTAMP '2019-06-22'
)
SELECT s.coach, o.outcome, coalesce(c.people, 0) AS crm_people, coalesce(e.people, 0) AS export_people,
       coalesce(c.people, 0) + coalesce(e.people, 0) AS people
FROM staff s CROSS JOIN (VALUES ('debt'), ('credit'), ('banking'), ('assets'), ('taxes'), ('goals')) o(outcome)
LEFT JOIN (SELECT coach, outcome, count(*) AS people FROM crm GROUP BY ALL) c USING (coach, outcome)
LEFT JOIN (SELECT coach, outcome, count(*) AS people FROM export GROUP BY ALL) e USING (coach, outcome)
