WITH roster AS (SELECT coach_id, full_name AS coach FROM coaches WHERE active),
eligible AS (
  SELECT m.id, m.date_time_c, m.customer_c, m.coach_met_with_c, m.debt_outcomes_c,
         m.credit_outcome_c, m.banking_outcome_c, m.assets_outcome_c, m.taxes_outcomes_c
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  WHERE (m.status_c = 'Attended' AND m.type_c = 'In-person')
     OR m.type_c IN ('Phone Call', 'Taxes', 'Inquiry', 'Workshop')
     OR (m.type_c = 'Light-touch' AND c.fake_customer_c = false)
),
clean AS (
  SELECT e.id, e.date_time_c, e.customer_c, r.coach,
         CASE WHEN isnan(e.debt_outcomes_c) THEN 0 WHEN e.debt_outcomes_c >= 1 THEN 1 ELSE 0 END AS debt,
         CAST(e.credit_outcome_c AS INTEGER) AS credit,
         CAST(e.banking_outcome_c AS INTEGER) AS banking,
         CAST(e.assets_outcome_c AS INTEGER) AS assets,
         CASE WHEN isnan(e.taxes_outcomes_c) THEN 0 WHEN e.taxes_outcomes_c >= 1 THEN 1 ELSE 0 END AS taxes,
         0 AS goals
  FROM eligible e JOIN roster r ON e.coach_met_with_c = r.coach_id
)
SELECT * FROM clean
