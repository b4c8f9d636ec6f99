WITH eligible AS (
  SELECT m.id, m.date_time_c, m.customer_c, m.coach_met_with_c, m.debt_outcomes_c,
         m.credit_outcome_c, m.banking_outcome_c, m.assets_outcome_c, m.taxes_outcomes_c
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  WHERE (m.status_c = 'Attended' AND m.type_c = 'In-person')
     OR m.type_c IN ('Phone Call', 'Taxes', 'Inquiry', 'Workshop')
     OR (m.type_c = 'Light-touch' AND c.fake_customer_c = false)
)
SELECT * FROM eligible
