WITH roster AS (SELECT coach_id, full_name AS coach FROM coaches WHERE active),
eligible AS (
  SELECT m.* FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  WHERE (m.status_c = 'Attended' AND m.type_c = 'In-person')
     OR m.type_c IN ('Phone Call', 'Taxes', 'Inquiry', 'Workshop')
     OR (m.type_c = 'Light-touch' AND c.fake_customer_c = false)
),
reached AS (
  SELECT meeting_c, sum(goal_outcomes_c) AS total FROM goals
  WHERE meeting_c IS NOT NULL AND NOT isnan(goal_outcomes_c) GROUP BY meeting_c
),
clean AS (
  SELECT e.id, e.customer_c, r.coach,
         CASE WHEN isnan(e.debt_outcomes_c) THEN 0 WHEN e.debt_outcomes_c >= 1 THEN 1 ELSE 0 END AS debt,
         CAST(e.credit_outcome_c AS INTEGER) AS credit,
         CAST(e.banking_outcome_c AS INTEGER) AS banking,
         CAST(e.assets_outcome_c AS INTEGER) AS assets,
         CASE WHEN isnan(e.taxes_outcomes_c) THEN 0 WHEN e.taxes_outcomes_c >= 1 THEN 1 ELSE 0 END AS taxes,
         CASE WHEN g.total >= 1 THEN 1 ELSE 0 END AS goals
  FROM eligible e JOIN roster r ON e.coach_met_with_c = r.coach_id
  LEFT JOIN reached g ON g.meeting_c = e.id
),
sums AS (
  SELECT customer_c, sum(debt) sd, sum(credit) sc, sum(banking) sb, sum(assets) sa, sum(taxes) st, sum(goals) sg
  FROM clean GROUP BY customer_c
),
master AS (
  SELECT k.*, (coalesce(s.sd, 0) = 1 OR coalesce(s.sc, 0) = 1)
     AND (coalesce(s.sb, 0) = 1 OR coalesce(s.sa, 0) = 1 OR coalesce(s.st, 0) = 1 OR coalesce(s.sg, 0) = 1) AS achieved
  FROM clean k JOIN sums s ON k.customer_c = s.customer_c
)
SELECT coach,
       CAST(coalesce(sum(debt), 0) AS BIGINT) AS debt, CAST(coalesce(sum(credit), 0) AS BIGINT) AS credit,
       CAST(coalesce(sum(banking), 0) AS BIGINT) AS banking, CAST(coalesce(sum(assets), 0) AS BIGINT) AS assets,
       CAST(coalesce(sum(taxes), 0) AS BIGINT) AS taxes, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(debt), 0) + coalesce(sum(credit), 0) + coalesce(sum(banking), 0)
            + coalesce(sum(assets), 0) + coalesce(sum(taxes), 0) + coalesce(sum(goals), 0) AS BIGINT) AS total_outcomes,
       CAST(count_if(achieved) AS BIGINT) AS achieving_mission,
       CAST(count(DISTINCT customer_c) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT id) AS BIGINT) AS total_meetings
FROM master GROUP BY coach
