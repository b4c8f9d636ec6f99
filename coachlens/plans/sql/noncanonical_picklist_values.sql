WITH canon(source, canonical) AS (
  VALUES ('crm_meetings.status_c', 'Attended'),
         ('crm_meetings.type_c', 'In-person'), ('crm_meetings.type_c', 'Phone Call'),
         ('crm_meetings.type_c', 'Taxes'), ('crm_meetings.type_c', 'Inquiry'),
         ('crm_meetings.type_c', 'Workshop'), ('crm_meetings.type_c', 'Light-touch'),
         ('touchpoints.credit_status', 'Pulled credit report and obtained TU FICO 4 score'),
         ('touchpoints.credit_status', 'Pulled credit report and file too thin to generate TU FICO 4 score')
),
vals AS (
  SELECT 'crm_meetings.status_c' AS source, status_c AS value, count(*) AS rows FROM crm_meetings WHERE status_c IS NOT NULL GROUP BY status_c
  UNION ALL
  SELECT 'crm_meetings.type_c', type_c, count(*) FROM crm_meetings WHERE type_c IS NOT NULL GROUP BY type_c
  UNION ALL
  SELECT 'touchpoints.credit_status', credit_status, count(*) FROM touchpoints WHERE credit_status IS NOT NULL GROUP BY credit_status
)
SELECT v.source, v.value, c.canonical, CAST(v.rows AS BIGINT) AS rows
FROM vals v JOIN canon c ON v.source = c.source AND lower(trim(v.value)) = lower(c.canonical)
WHERE v.value NOT IN (SELECT canonical FROM canon c2 WHERE c2.source = v.source)
