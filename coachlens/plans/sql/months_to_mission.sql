WITH roster AS (SELECT coach_id, full_name AS coach FROM coaches WHERE active),
eligible AS (
  SELECT m.id, m.date_time_c, m.customer_c, m.coach_met_with_c, m.debt_outcomes_c,
         m.credit_outcome_c, m.banking_outcome_c, m.assets_outcome_c, m.taxes_outcomes_c
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  WHERE m.status_c = 'Attended'
    AND m.type_c IN ('In-person', 'Phone Call', 'Taxes', 'Inquiry', 'Workshop', 'Light-touch')
    AND c.fake_customer_c = false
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
),
dated AS (SELECT * FROM clean WHERE date_time_c < TIMESTAMP '2019-06-22'),
running AS (
  SELECT *,
    sum(CASE WHEN debt = 1 OR credit = 1 THEN 1 ELSE 0 END)
      OVER (PARTITION BY customer_c ORDER BY date_time_c, id ROWS UNBOUNDED PRECEDING) AS deficits,
    sum(CASE WHEN banking = 1 OR assets = 1 OR taxes = 1 OR goals = 1 THEN 1 ELSE 0 END)
      OVER (PARTITION BY customer_c ORDER BY date_time_c, id ROWS UNBOUNDED PRECEDING) AS assets_seen
  FROM dated
),
reached AS (
  SELECT *, row_number() OVER (PARTITION BY customer_c ORDER BY date_time_c, id) AS rn
  FROM running WHERE deficits >= 1 AND assets_seen >= 1
),
people AS (
  SELECT customer_c, datediff('month', s.started, TIMESTAMP '2019-06-21') AS followed,
         datediff('month', s.started, r.date_time_c) AS achieved_in
  FROM (SELECT customer_c, min(date_time_c) AS started FROM dated GROUP BY customer_c) s
  LEFT JOIN (SELECT * FROM reached WHERE rn = 1) r USING (customer_c)
),
months AS (
  SELECT CAST(t.month AS INTEGER) AS month, count(*) AS waiting, count(*) FILTER (achieved_in = t.month) AS achieved
  FROM people JOIN range(0, 1200) t(month) ON t.month <= followed AND t.month <= coalesce(achieved_in, followed)
  GROUP BY t.month
)
SELECT month, waiting, achieved,
       1 - product(1 - achieved / waiting) OVER (ORDER BY month) AS share_achieved
FROM months
