WITH served AS (
  SELECT DISTINCT k.full_name AS coach, c.id, c.name
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  JOIN coaches k ON k.active AND m.coach_met_with_c = k.coach_id
  WHERE m.status_c = 'Attended' AND c.fake_customer_c = false
    AND m.type_c IN ('In-person', 'Phone Call', 'Taxes', 'Inquiry', 'Workshop', 'Light-touch')
    AND m.date_time_c >= TIMESTAMP '2019-01-01' AND m.date_time_c < TIMESTAMP '2019-06-22'
),
seen AS (
  SELECT k.full_name AS coach, t.participant_id,
         CASE WHEN regexp_matches(t.name, '[^\t-\r\x{85}\p{Z}]') THEN t.name END AS name, t.meeting_date
  FROM touchpoints t JOIN (SELECT DISTINCT full_name, export_name FROM coaches WHERE active) k ON t.coach = k.export_name
  WHERE t.participant_id IS NOT NULL AND t.meeting_date >= TIMESTAMP '2019-01-01' AND t.meeting_date < TIMESTAMP '2019-06-22'
),
participants AS (
  SELECT coach, participant_id, name FROM seen
  QUALIFY row_number() OVER (PARTITION BY coach, participant_id ORDER BY name IS NULL, meeting_date DESC, name) = 1
),
people AS (
  SELECT coach, name, 1 AS crm, 0 AS export FROM served UNION ALL SELECT coach, name, 0, 1 FROM participants
),
alike AS (
  SELECT coach, nullif(lower(nfc_normalize(trim(regexp_replace(name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')))), '') AS person,
         sum(crm) AS crm, sum(export) AS export
  FROM people GROUP BY ALL
),
totals AS (
  SELECT coach, sum(crm) AS crm, sum(export) AS export,
         coalesce(sum(least(crm, export)) FILTER (person IS NOT NULL), 0) AS pairs
  FROM alike GROUP BY coach
)
SELECT s.coach, CAST(coalesce(crm, 0) AS BIGINT) AS crm_people, CAST(coalesce(export, 0) AS BIGINT) AS export_people,
       CAST(coalesce(pairs, 0) AS BIGINT) AS possible_matches,
       CAST(coalesce(crm + export - pairs, 0) AS BIGINT) AS fewest_people,
       CAST(coalesce(crm + export, 0) AS BIGINT) AS most_people
FROM (SELECT DISTINCT full_name AS coach FROM coaches WHERE active) s LEFT JOIN totals USING (coach)
