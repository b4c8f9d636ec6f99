WITH roster AS (SELECT coach_id, full_name AS coach FROM coaches WHERE active)
SELECT r.coach,
       CAST(count_if(m.status_c = 'Attended') AS BIGINT) AS attended,
       CAST(count_if(m.status_c = 'No-show') AS BIGINT) AS no_shows,
       CASE WHEN count_if(m.status_c = 'Attended') + count_if(m.status_c = 'No-show') = 0 THEN NULL
            ELSE CAST(count_if(m.status_c = 'No-show') AS DOUBLE)
                 / CAST(count_if(m.status_c = 'Attended') + count_if(m.status_c = 'No-show') AS DOUBLE) END AS no_show_rate
FROM crm_meetings m JOIN roster r ON m.coach_met_with_c = r.coach_id
JOIN crm_customers c ON m.customer_c = c.id AND NOT c.fake_customer_c
WHERE m.date_time_c < TIMESTAMP '2019-06-22 00:00:00'
GROUP BY r.coach
