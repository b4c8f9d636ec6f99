WITH clean AS (
  SELECT m.customer_c, CAST(date_trunc('month', m.date_time_c) AS DATE) AS month
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  JOIN coaches k ON m.coach_met_with_c = k.coach_id AND k.active
  WHERE m.status_c = 'Attended' AND c.fake_customer_c = false AND m.date_time_c < TIMESTAMP '2019-06-22'
    AND m.type_c IN ('In-person', 'Phone Call', 'Taxes', 'Inquiry', 'Workshop', 'Light-touch')
),
started AS (SELECT customer_c, min(month) AS cohort FROM clean GROUP BY customer_c),
sizes AS (SELECT cohort, count(*) AS customers FROM started GROUP BY cohort),
grid AS (
  SELECT cohort, customers, unnest(range(0, date_diff('month', cohort, DATE '2019-06-01') + 1)) AS months_since
  FROM sizes
),
active AS (
  SELECT s.cohort, date_diff('month', s.cohort, c.month) AS months_since, count(DISTINCT c.customer_c) AS active
  FROM started s JOIN clean c USING (customer_c) GROUP BY ALL
)
SELECT g.cohort, CAST(g.months_since AS INTEGER) AS months_since, g.customers,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0) / g.customers AS retention
FROM grid g LEFT JOIN active a USING (cohort, months_since)
