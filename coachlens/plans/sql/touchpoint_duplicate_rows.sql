SELECT participant_id, name, coach, monthly_wages, monthly_nonearned_income, meeting_date, credit_status,
       CAST(count(*) AS BIGINT) AS copies
FROM touchpoints
GROUP BY ALL
HAVING count(*) >= 2
