SELECT m.id, m.customer_c, m.coach_met_with_c, m.date_time_c,
       CASE WHEN m.customer_c IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM crm_meetings m
WHERE m.customer_c IS NULL OR NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.id = m.customer_c)
