WITH active AS (SELECT export_name FROM coaches WHERE active),
pulls AS (
  SELECT t.* FROM touchpoints t
  WHERE t.coach IN (SELECT export_name FROM active)
    AND t.credit_status IN ('Pulled credit report and obtained TU FICO 4 score',
                            'Pulled credit report and file too thin to generate TU FICO 4 score')
),
last AS (
  SELECT participant_id, max(meeting_date) AS last_pull_date, CAST(count(*) AS BIGINT) AS pulls,
         (epoch_us(TIMESTAMP '2019-06-21 00:00:00') - epoch_us(max(meeting_date))) / 86400000000.0 AS days_since_last_pull
  FROM pulls WHERE participant_id IS NOT NULL GROUP BY participant_id
)
SELECT * FROM last
