WITH counts AS (
  SELECT customer_c, count(*) AS meeting_rows, count_if(status_c = 'Attended') AS attended_meetings
  FROM crm_meetings WHERE customer_c IS NOT NULL GROUP BY customer_c
)
SELECT c.id, c.primary_coach_c, c.total_meetings_c AS stored_total_meetings,
       CAST(coalesce(k.meeting_rows, 0) AS BIGINT) AS meeting_rows,
       CAST(coalesce(k.attended_meetings, 0) AS BIGINT) AS attended_meetings,
       c.total_meetings_c - CAST(coalesce(k.attended_meetings, 0) AS BIGINT) AS stored_minus_attended
FROM crm_customers c LEFT JOIN counts k ON k.customer_c = c.id
