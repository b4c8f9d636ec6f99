WITH active AS (SELECT export_name FROM coaches WHERE active)
SELECT participant_id, CAST(count(*) AS BIGINT) AS touchpoints, max(meeting_date) AS last_meeting_date
FROM touchpoints
WHERE coach IN (SELECT export_name FROM active) AND participant_id IS NOT NULL
GROUP BY participant_id
HAVING count_if(coalesce(credit_status IN ('Pulled credit report and obtained TU FICO 4 score',
                                           'Pulled credit report and file too thin to generate TU FICO 4 score'), false)) = 0
