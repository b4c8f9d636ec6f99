WITH active AS (SELECT export_name FROM coaches WHERE active),
pulls AS (
  SELECT t.* FROM touchpoints t
  WHERE t.coach IN (SELECT export_name FROM active)
    AND t.credit_status IN ('Pulled credit report and obtained TU FICO 4 score',
                            'Pulled credit report and file too thin to generate TU FICO 4 score')
)
SELECT participant_id, name, coach, monthly_wages, monthly_nonearned_income,
       meeting_date AS pull_date,
       CASE WHEN participant_id IS NULL THEN NULL ELSE max(meeting_date) OVER (PARTITION BY participant_id) END AS last_pull_date,
       (epoch_us(TIMESTAMP '2019-06-21 00:00:00')
        - epoch_us(CASE WHEN participant_id IS NULL THEN NULL ELSE max(meeting_date) OVER (PARTITION BY participant_id) END))
        / 86400000000.0 AS days_since_last_pull
FROM pulls
