WITH roster AS (SELECT coach_id, full_name AS coach FROM coaches WHERE active),
last AS (
  SELECT customer_c, max(date_time_c) AS last_attended FROM crm_meetings
  WHERE status_c = 'Attended' AND date_time_c < TIMESTAMP '2019-06-22 00:00:00' AND customer_c IS NOT NULL
  GROUP BY customer_c
)
SELECT c.id, c.name, r.coach AS primary_coach, l.last_attended,
       (epoch_us(TIMESTAMP '2019-06-21 00:00:00') - epoch_us(l.last_attended)) / 86400000000.0 AS days_since
FROM crm_customers c
JOIN roster r ON c.primary_coach_c = r.coach_id
JOIN last l ON l.customer_c = c.id
WHERE c.fake_customer_c = false AND l.last_attended < TIMESTAMP '2019-03-23 00:00:00'
