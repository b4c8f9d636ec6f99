WITH roster AS (SELECT coach_id, full_name AS coach FROM coaches WHERE active),
eligible AS (
  SELECT m.id, m.date_time_c, m.customer_c, m.coach_met_with_c, m.debt_outcomes_c,
         m.credit_outcome_c, m.banking_outcome_c, m.assets_outcome_c, m.taxes_outcomes_c
  FROM crm_meetings m JOIN crm_customers c ON m.customer_c = c.id
  WHERE m.status_c = 'Attended'
    AND m.type_c IN ('In-person', 'Phone Call', 'Taxes', 'Inquiry', 'Workshop', 'Light-touch')
    AND c.fake_customer_c = false
),
clean AS (
  SELECT e.id, e.date_time_c, e.customer_c, r.coach,
         CASE WHEN isnan(e.debt_outcomes_c) THEN 0 WHEN e.debt_outcomes_c >= 1 THEN 1 ELSE 0 END AS debt,
         CAST(e.credit_outcome_c AS INTEGER) AS credit,
         CAST(e.banking_outcome_c AS INTEGER) AS banking,
         CAST(e.assets_outcome_c AS INTEGER) AS assets,
         CASE WHEN isnan(e.taxes_outcomes_c) THEN 0 WHEN e.taxes_outcomes_c >= 1 THEN 1 ELSE 0 END AS taxes,
         0 AS goals
  FROM eligible e JOIN roster r ON e.coach_met_with_c = r.coach_id
),
sums AS (
  SELECT customer_c,
         CAST(coalesce(sum(debt), 0) AS BIGINT) AS sum_debt,
         CAST(coalesce(sum(credit), 0) AS BIGINT) AS sum_credit,
         CAST(coalesce(sum(banking), 0) AS BIGINT) AS sum_banking,
         CAST(coalesce(sum(assets), 0) AS BIGINT) AS sum_assets,
         CAST(coalesce(sum(taxes), 0) AS BIGINT) AS sum_taxes,
         CAST(coalesce(sum(goals), 0) AS BIGINT) AS sum_goals
  FROM clean GROUP BY customer_c
),
flags AS (
  SELECT *,
         (sum_debt >= 1 OR sum_credit >= 1) AS deficit_oriented,
         (sum_banking >= 1 OR sum_assets >= 1 OR sum_taxes >= 1 OR sum_goals >= 1) AS asset_oriented,
         (sum_debt >= 1 OR sum_credit >= 1)
           AND (sum_banking >= 1 OR sum_assets >= 1 OR sum_taxes >= 1 OR sum_goals >= 1) AS achieved
  FROM sums
),
master AS (
  SELECT k.id, k.date_time_c, k.customer_c, k.coach, k.debt, k.credit, k.banking, k.assets,
         k.taxes, k.goals, f.deficit_oriented, f.asset_oriented, f.achieved
  FROM clean k JOIN flags f ON k.customer_c = f.customer_c
),
score AS (
SELECT coach,
       CAST(coalesce(sum(debt), 0) AS BIGINT) AS debt,
       CAST(coalesce(sum(credit), 0) AS BIGINT) AS credit,
       CAST(coalesce(sum(banking), 0) AS BIGINT) AS banking,
       CAST(coalesce(sum(assets), 0) AS BIGINT) AS assets,
       CAST(coalesce(sum(taxes), 0) AS BIGINT) AS taxes,
       CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(debt), 0) + coalesce(sum(credit), 0) + coalesce(sum(banking), 0) + coalesce(sum(assets), 0) + coalesce(sum(taxes), 0) + coalesce(sum(goals), 0) AS BIGINT) AS total_outcomes,
       CAST(count(DISTINCT CASE WHEN achieved THEN customer_c END) AS BIGINT) AS achieving_mission,
       CAST(count(DISTINCT customer_c) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT id) AS BIGINT) AS total_meetings
FROM master

GROUP BY coach
)
SELECT coach, total_meetings,
       total_meetings / ((datediff('day', DATE '2019-01-01', DATE '2019-06-21') / 365) * 640.0) AS meetings_progress,
       total_meetings / ((datediff('day', DATE '2019-01-01', DATE '2019-06-21') / 365) * 640.0) - 1.0 AS meetings_delta,
       total_outcomes,
       total_outcomes / ((datediff('day', DATE '2019-01-01', DATE '2019-06-21') / 365) * 235.0) AS outcomes_progress,
       total_outcomes / ((datediff('day', DATE '2019-01-01', DATE '2019-06-21') / 365) * 235.0) - 1.0 AS outcomes_delta
FROM score
