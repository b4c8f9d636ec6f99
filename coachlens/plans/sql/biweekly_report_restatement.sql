WITH clean AS (
  SELECT k.full_name AS coach, m.date_time_c, m.createddate,
         CASE WHEN m.debt_outcomes_c >= 1 AND NOT isnan(m.debt_outcomes_c) THEN 1 ELSE 0 END
         + CASE WHEN m.taxes_outcomes_c >= 1 AND NOT isnan(m.taxes_outcomes_c) THEN 1 ELSE 0 END
         + coalesce(CAST(m.credit_outcome_c AS INTEGER), 0) + coalesce(CAST(m.banking_outcome_c AS INTEGER), 0)
         + coalesce(CAST(m.assets_outcome_c AS INTEGER), 0) AS outcomes
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  JOIN coaches k ON m.coach_met_with_c = k.coach_id AND k.active
  WHERE (m.status_c = 'Attended' AND m.type_c = 'In-person')
     OR m.type_c IN ('Phone Call', 'Taxes', 'Inquiry', 'Workshop')
     OR (m.type_c = 'Light-touch' AND c.fake_customer_c = false)
),
reports AS (SELECT DATE '2019-06-21' - CAST(14 * n AS INTEGER) AS report_date FROM range(0, 1000) t(n))
SELECT coach, report_date,
       count_if(createddate < report_date + INTERVAL 1 DAY) AS reported_meetings,
       count(*) AS current_meetings,
       CAST(coalesce(sum(outcomes) FILTER (createddate < report_date + INTERVAL 1 DAY), 0) AS BIGINT) AS reported_outcomes,
       CAST(sum(outcomes) AS BIGINT) AS current_outcomes
FROM clean JOIN reports ON date_time_c >= report_date - INTERVAL 14 DAY AND date_time_c < report_date + INTERVAL 1 DAY
GROUP BY coach, report_date
