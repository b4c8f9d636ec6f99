SELECT k.coach_id, k.full_name,
       CAST(count_if(c.fake_customer_c = false) AS BIGINT) AS customers,
       CAST(count_if(c.id IS NOT NULL AND (c.fake_customer_c IS NULL OR c.fake_customer_c)) AS BIGINT) AS fake_or_unknown,
       CAST(count_if(c.fake_customer_c = false AND c.credit_score_baseline_meeting_date_c IS NOT NULL) AS BIGINT) AS baselined,
       CAST(count_if(c.fake_customer_c = false AND c.credit_outcome_c) AS BIGINT) AS credit_outcomes,
       avg(CASE WHEN c.fake_customer_c = false THEN c.credit_score_change_c END) AS mean_score_change
FROM coaches k LEFT JOIN crm_customers c ON c.primary_coach_c = k.coach_id
GROUP BY k.coach_id, k.full_name
