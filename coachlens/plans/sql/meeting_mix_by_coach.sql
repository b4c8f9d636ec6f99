SELECT m.coach_met_with_c, c.full_name AS coach, m.status_c, m.type_c, CAST(count(*) AS BIGINT) AS meetings
FROM crm_meetings m LEFT JOIN coaches c ON c.coach_id = m.coach_met_with_c
GROUP BY m.coach_met_with_c, c.full_name, m.status_c, m.type_c
